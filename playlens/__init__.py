"""playlens: Spark-native analytics for game catalogs, review text and sales series.

The package is a set of functions that take and return Spark DataFrames:

* ``sources``   - declared schemas, table access, CSV and text readers and writers.
* ``functions`` - column expressions: number parsing, text normalisation, time parsing.
* ``operators`` - reusable relational building blocks: per-group top-k, prefix sums
  with bounded partitions, linear recurrences for exponential smoothing.
* ``plans``     - the jobs themselves: catalog report, listing ingestion, review text,
  classifiers, word vectors and seasonal analysis and forecasting of sales series.
* ``streaming`` - Structured Streaming versions of the ingestion and word-count jobs.

Every job is a lazy plan; nothing is collected to the driver except small, size-checked
dimension data (the segmentation lexicon) and model-fitting statistics.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
