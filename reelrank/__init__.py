"""reelrank: a PySpark recommendation and rating-analytics library.

Every operator takes and returns Spark DataFrames.  The package is split into

* ``sources``   - typed readers of the raw tables and writers of result tables,
* ``functions`` - column expressions (literal-cell parsing, tokens, hashing, scalars),
* ``operators`` - table-level building blocks (cleaning, joins, ranking, models, metrics),
* ``plans``     - end-to-end jobs that read a folder of tables and return results,
* ``streaming`` - Structured Streaming versions of the ingestion and serving jobs.
"""

__version__ = "0.1.0"
