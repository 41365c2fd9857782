"""Declared schemas of the raw inputs and a reader for tables stored as parquet.

Numbers scraped from the site stay strings in the raw tables; typing happens in the
plans, with explicit parsing rules, so that bad values become nulls instead of errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw game-listing fetches: one row per HTTP response.
LISTING_PAGES = "genre_id int, page_no int, fetched_at timestamp_ntz, body string"

# The older crawl: one CSV per genre, every cell still text.
CATALOG_ROWS = (
    "file_no int, row_no string, name string, star string, rating string, platforms string, "
    "n_ratings string, genres string, content string, type string"
)

# The CSV layout of one catalog file (file_no comes from the file name).
CATALOG_CSV = (
    "row_no string, name string, star string, rating string, platforms string, "
    "n_ratings string, genres string, content string, type string"
)

GENRE_LABELS = "genre_id int, file_no int, label string"

# The nine-column scraped user-review layout.
USER_REVIEWS = (
    "user_name string, user_id string, age string, sex string, locate string, "
    "content string, content_id string, rating string, time string"
)

OUTLET_SALES = "outlet_id bigint, t int, x double"

LEXICON = "word string"

SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "catalog_rows": CATALOG_ROWS,
    "genre_labels": GENRE_LABELS,
    "user_reviews": USER_REVIEWS,
    "outlet_sales": OUTLET_SALES,
    "lexicon": LEXICON,
}


# Tables whose rows carry long text that the jobs parse or segment row by row.
TEXT_TABLES = {"listing_pages", "user_reviews"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with the declared schema when there is one.

    A text table whose scan yields fewer splits than the cluster has cores (a file with
    few row groups) is spread round-robin over all cores, because parsing and
    segmentation cost far more than the shuffle; a large table, already read in many
    splits, is left as it is.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(path)
    if name in TEXT_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def bind_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Name the columns of ``df`` by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)

