"""User reviews as a stream: the typed review table and running word counts.

Repeats are dropped by a streaming deduplication on a SHA-256 digest of the whole raw
row, with no watermark: a copy that arrives months after the first is still recognised.
The state keeps one 64-character digest per distinct row (not the row), in the state
store named by ``spark.sql.streaming.stateStore.providerClass`` - RocksDB, on disk, when
the session does not name one.

* :func:`start_review_ingest` appends typed rows with the parquet file sink, whose commit
  log makes every micro-batch land exactly once, also across restarts.
* :func:`start_review_word_count` keeps ``count`` per word as streaming state and, per
  micro-batch, writes the new totals of the words it changed to its own ``batch``
  partition; the current count of a word is its total from the latest batch
  (:func:`read_word_counts`).  A replayed batch rewrites the same partition with the same
  totals, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions.text import explode_tokens, segment_text
from playlens.plans.reviews import type_reviews
from playlens.sources.tables import USER_REVIEWS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
RAW_COLUMNS = ["user_name", "user_id", "age", "sex", "locate", "content", "content_id", "rating", "time"]


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the row as JSON with nulls written out: equal rows, and only they, share it."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def _use_disk_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def _distinct_reviews(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(USER_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    keyed = raw.withColumn("__digest", row_digest(RAW_COLUMNS))
    return keyed.dropDuplicates(["__digest"]).drop("__digest")


def start_review_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the typed form of every new distinct review row from ``source`` to ``table``."""
    _use_disk_state(spark)
    typed = type_reviews(_distinct_reviews(spark, source, max_files_per_trigger))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def start_review_word_count(
    spark: SparkSession,
    source: str,
    pattern: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain word counts over the distinct review rows arriving in ``source``."""
    _use_disk_state(spark)
    reviews = _distinct_reviews(spark, source, max_files_per_trigger)
    words = explode_tokens(reviews, segment_text("content", pattern))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(store)
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(write_totals).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current ``(word, n)``: each word's total from the latest batch that changed it."""
    totals = spark.read.parquet(store)
    return totals.groupBy("word").agg(F.max_by("n", "batch").cast("bigint").alias("n"))
