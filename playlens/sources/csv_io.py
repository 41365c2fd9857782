"""CSV and text readers and writers for the catalog files and the review corpus.

Review text holds newlines, commas and double quotes, so CSV is always written with
doubled quotes (``escape='"'``), without white-space trimming, and read back with
``multiLine=True``.  A multi-line file cannot be split, so read parallelism comes from
the number of files.  Files written here are read back exactly, with every kind of line ending
inside their text.  For other files the CSV parser finds the row ends by itself and turns the line
endings inside quoted text into ``\n``; name the row end (``line_sep``) to keep them as they are.  Writers never repartition by the folder key: every task writes
its own file into each folder it holds rows for, so a large genre is written in parallel.
Writers never replace an existing folder: they fail if the path exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sources.tables import CATALOG_CSV, USER_REVIEWS

# A quoted empty field is read as this marker and mapped back to "", so empty text and
# null (an unquoted empty field) stay distinct through a write and re-read.
EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

CSV_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(c) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c)
            if t == "string"
            else F.col(c)
            for c, t in df.dtypes
        ]
    )


def _reader(spark: SparkSession, schema: str, line_sep: str | None):
    reader = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY_MARK)
        .option("multiLine", "true")
        .option("header", "false")
    )
    return reader.option("lineSep", line_sep) if line_sep else reader


def read_catalog_csv(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read every ``<n>.csv`` catalog file under ``path`` in one pass, as raw text cells.

    ``file_no`` comes from each row's file name; header lines stay as data rows (their
    ``row_no`` is not a number), exactly as the files were produced.
    """
    df = _reader(spark, CATALOG_CSV, line_sep).csv(path)
    file_no = F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)\.csv$", 1)
    return _restore_empty(df.select(F.when(file_no != "", file_no.cast("int")).alias("file_no"), *df.columns))


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog rows written by :func:`write_catalog_files` (``file_no=<n>`` folders)."""
    df = _reader(spark, f"{CATALOG_CSV}, file_no int", "\n").csv(path)
    return _restore_empty(df.select("file_no", *[c for c in df.columns if c != "file_no"]))


def read_user_reviews_csv(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read headerless nine-column user-review CSV files, every cell as text.  A row with any other number of
    columns is an error when it is read, whichever columns are asked for."""
    reader = _reader(spark, USER_REVIEWS, line_sep).option("mode", "FAILFAST").option("columnPruning", "false")
    return _restore_empty(reader.csv(path))


def write_user_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Write the nine text columns of raw reviews as headerless CSV, to be read with row ends ``\n``."""
    columns = [c.split()[0] for c in USER_REVIEWS.split(", ")]
    reviews.select(*columns).write.options(**CSV_OPTIONS).option("header", "false").csv(path)


def read_series_csv(spark: SparkSession, path: str, key: str = "series") -> DataFrame:
    """Read headerless ``period,value`` files as ``(key, t, x)``; a file's name without its
    extension is the series key, so a folder of files is one long table of series."""
    df = spark.read.schema("t int, x double").option("header", "false").csv(path)
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "")
    return df.select(name.alias(key), "t", "x")


def write_outlet_series(sales: DataFrame, path: str) -> None:
    """Write monthly sales as headerless lines ``period,value,outlet``: the outlet is a third field, since a file per
    outlet would be very many small ones."""
    sales.select("t", "x", "outlet_id").write.option("header", "false").csv(path)


def read_outlet_series(spark: SparkSession, path: str) -> DataFrame:
    """Read lines ``period,value,outlet`` as ``(outlet_id, t, x)``.  Numbers come back exactly, an empty value is null,
    and anything that is not a number is an error."""
    reader = spark.read.schema("t int, x double, outlet_id bigint").option("header", "false").option("mode", "FAILFAST")
    return reader.csv(path).select("outlet_id", "t", "x")


def write_corpus_text(corpus: DataFrame, path: str) -> None:
    """Write each text of ``(file_no, content)`` unquoted and with a line feed after it, one folder per ``file_no``; nulls are left out."""
    corpus.where("content is not null").select("file_no", F.col("content").alias("value")).write.partitionBy("file_no").text(path)


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_no, line)``: every line of all genres' text files under ``path``.  Lines end at a line feed, a carriage return or both."""
    return spark.read.schema("value string, file_no int").text(path).select("file_no", F.col("value").alias("line"))


def write_catalog_files(rows: DataFrame, path: str) -> None:
    """Write raw catalog rows as one headerless CSV folder per ``file_no``."""
    (
        rows.write.options(**CSV_OPTIONS)
        .option("header", "false")
        .partitionBy("file_no")
        .csv(path)
    )


def write_review_corpus(corpus: DataFrame, path: str) -> None:
    """Write ``(file_no, id, content)`` as headerless CSV, one folder per ``file_no``,
    with ``id`` beside the text so the pair survives the hand-off."""
    (
        corpus.select("file_no", "id", "content")
        .write.options(**CSV_OPTIONS)
        .option("header", "false")
        .partitionBy("file_no")
        .csv(path)
    )


def read_review_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus written by :func:`write_review_corpus` back as ``(file_no, id, content)``."""
    df = _reader(spark, "id bigint, content string, file_no int", "\n").csv(path)
    return _restore_empty(df.select("file_no", "id", "content"))


def write_text_lines(df: DataFrame, col: str, path: str) -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(col).alias("value")).write.text(path)


def write_partitioned_csv(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` as CSV with a header, one folder per value of ``by``."""
    (
        df.write.options(**CSV_OPTIONS)
        .option("header", "true")
        .partitionBy(by)
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` (a folder or a glob of folders) as ``value``."""
    return spark.read.text(path)


# A count line as :func:`write_text_lines` writes word counts: ``(word,n)``.
COUNT_LINE = r"^\((.*),(\d+)\)$"


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Word counts read back from ``(word,n)`` text lines as ``(word, n)``; the count is the
    digits after the last comma, so a word may itself hold commas."""
    lines = read_text_lines(spark, path)
    return lines.select(
        F.regexp_extract("value", COUNT_LINE, 1).alias("word"),
        F.regexp_extract("value", COUNT_LINE, 2).cast("bigint").alias("n"),
    )
