"""Ship kernel modules to Python workers by value.

Arrow-batched kernels (``applyInPandas``) are plain functions in this package.  Pickling
their modules by value lets workers run them even where the package is not installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
