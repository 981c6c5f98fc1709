"""Factors for users that a trained rating model doesn't know, from their ratings of its items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.operators.models import FactorModel

ship_by_value(__name__)


def fit_users(ratings: DataFrame, model: FactorModel, reg: float) -> DataFrame:
    """``(user_id, bias, factors)`` that fit each user's ``ratings`` best while the items stay fixed.

    Bias ``b`` and factors ``p`` minimise, summed over the user's rows of model items,
    ``(rating - mu - item bias - b - p.q)^2 + reg * (b^2 + |p|^2)``: a ridge regression, whose
    solution needs only sums of products over the rows.  Those are added up in the shuffle, so it
    matters neither how many ratings a user has nor in which order; users without a row of a model
    item are left out."""
    width = model.k + 1
    items = model.items.select("item_id", F.col("bias").alias("_bi"), F.col("factors").alias("_q"))
    rows = ratings.select("user_id", "item_id", "rating").join(items, "item_id")
    x = [F.lit(1.0), *(F.col("_q")[d] for d in range(model.k))]
    y = F.col("rating") - F.lit(float(model.mu)) - F.col("_bi")
    upper = [(i, j) for i in range(width) for j in range(i, width)]
    sums = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x[i] * x[j]) for i, j in upper]).alias("products"),
        F.array(*[F.sum(x_i * y) for x_i in x]).alias("targets"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        i, j = np.array(upper).T
        for frame in batches:
            if len(frame):
                normal = np.zeros((len(frame), width, width))
                normal[:, i, j] = normal[:, j, i] = np.stack(frame["products"])
                normal += reg * frame["n"].to_numpy()[:, None, None] * np.eye(width)
                found = np.linalg.solve(normal, np.stack(frame["targets"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": frame["user_id"], "bias": found[:, 0], "factors": list(found[:, 1:])})

    return sums.mapInPandas(solve, "user_id long, bias double, factors array<double>")
