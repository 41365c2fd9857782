"""Listing the long passages that stand more than once in the corpus, each as long as its copies agree."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.repeats import SKETCH_BITS, Windows, suspected_windows
from playlens.llm.sketch import as_bytes, count_min
from playlens.session import scratch_path

# Unicode's white space outside ASCII.
WIDE_SPACE = r"[\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def _chained(places: DataFrame) -> DataFrame:
    """``places`` with whether each run of words goes on: all its copies are followed by one and the same run, which stands nowhere else."""
    spark, run = places.sparkSession, ["window", "part"]
    path = scratch_path(spark, "chained")
    in_order = Window.partitionBy("key").orderBy("at")
    after = F.lead(F.struct("at", "n", *run)).over(in_order)
    pairs = places.withColumn("after", after).where("after.at = at + 1 and after.n = n")
    pairs = pairs.groupBy(*run, "n", F.col("after.window").alias("w"), F.col("after.part").alias("p")).agg(F.count(F.lit(1)).alias("together"))
    pairs.where("together = n").select(*run, F.lit(True).alias("goes_on")).write.parquet(path)
    return places.join(spark.read.parquet(path), run, "left")


def repeated_passages(docs: DataFrame, least: int = 50, text_col: str = "text", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``(text, n_places, n_docs)`` of every passage of at least ``least`` words that stands at two places or more.

    A passage is as long as possible while each run of ``least`` words in it has as many places as the whole, so every
    repeated run is in exactly one passage.  Words lie between Unicode white space and are compared as they are (by 96 bits of
    hashes).  Places may overlap.  Every row is a document of its own, whatever its id; a null text has no words.
    """
    spark, base = docs.sparkSession, scratch_path(docs.sparkSession, "passages")
    # Numbers given to rows hold only once written.
    docs.select(F.monotonically_increasing_id().alias("key"), F.regexp_replace(text_col, WIDE_SPACE, " ").alias("text")).write.parquet(f"{base}/texts")
    texts = spark.read.parquet(f"{base}/texts")

    sketch = spark.sparkContext.broadcast(count_min(as_bytes(texts, "text"), lambda: Windows(least).places, sketch_bits))
    suspected_windows(texts, sketch, least, "key", "text").write.parquet(f"{base}/suspects")
    suspects, run = spark.read.parquet(f"{base}/suspects"), ["window", "part"]
    suspects.groupBy(*run).agg(F.count(F.lit(1)).alias("n")).where("n > 1").write.parquet(f"{base}/counts")
    suspects.join(spark.read.parquet(f"{base}/counts"), run).write.parquet(f"{base}/places")

    in_order = Window.partitionBy("key").orderBy("at")
    before = F.lag(F.struct("at", "goes_on")).over(in_order)
    starts = ~F.coalesce((F.col("before.at") == F.col("at") - 1) & F.col("before.goes_on"), F.lit(False))
    places = _chained(spark.read.parquet(f"{base}/places")).withColumn("before", before).withColumn("starts", starts)
    places = places.withColumn("passage", F.sum(F.col("starts").cast("int")).over(in_order))
    found = places.groupBy("key", "passage").agg(F.min(F.struct("at", *run)).alias("first"), F.max("at").alias("last"))
    # All copies of a passage begin with the same run, so one of them lends its text.
    found = found.groupBy("first.window", "first.part", "key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("first.at", "last")).alias("span"))
    found = found.groupBy(*run).agg(F.sum("n").alias("n_places"), F.count(F.lit(1)).alias("n_docs"), F.min(F.struct("key", "span")).alias("one"))
    spans = found.select("one.key", F.struct("one.span.at", "one.span.last", "n_places", "n_docs").alias("span"))
    spans = spans.groupBy("key").agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.split()
                rows = [(b" ".join(words[s["at"] : s["last"] + least]).decode(), s["n_places"], s["n_docs"]) for s in spans]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["text", "n_places", "n_docs"])

    return texts.join(spans, "key").select(F.col("text").cast("binary"), "spans").mapInArrow(cut, "text string, n_places bigint, n_docs bigint")
