"""Listing-page ingestion as an upsert: fetches arrive in batches or as a stream, in any
order, and the catalog always equals a one-shot ingestion of every fetch so far.

Pages are grouped in blocks of ``PAGE_BLOCK`` consecutive page numbers per genre.  A store
folder holds four parquet tables, all partitioned by ``genre_id`` and ``block``:

* ``page_log`` - per batch (a further ``batch`` partition), each page's latest valid
  fetch in that batch, raw body kept;
* ``pages`` - per page, the game count of its latest valid fetch over all batches;
* ``games`` - the typed games of those fetches, without ids;
* ``quarantine`` - fetches whose body is not a usable listing page (by ``batch`` only).

Merging a batch writes its own log partitions, then recomputes the blocks the batch
touched from their log and replaces only those blocks in ``pages`` and ``games`` (dynamic
partition overwrite).  So the work of a batch follows the pages it brings, not the size of
their genre: a genre holding a third of all games is never rewritten for one changed page.
Game ids - a page's position along its genre - are derived when the catalog is read
(:func:`read_catalog`), from ``pages``, which has one row per page.

Every write replaces exactly the partitions the batch owns and nothing reads a table it
writes, so replaying a batch after a failure or a restart changes nothing.  A page's
games always come from its latest valid fetch over all batches, so a late fetch with an
older ``fetched_at`` never replaces a newer one.  A touched block that ends with no pages
keeps one marker row (``page_no`` null) so that its partitions are still replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.plans import ingest as plan
from playlens.sources.tables import LISTING_PAGES

PAGE_BLOCK = 64
# A block holds a bounded number of pages, so one task can write it as one file.
BLOCK = ["genre_id", "block"]

# Declared, because a table has no file to take its layout from until the first row arrives.
STORED = {
    "page_log": "page_no int, fetched_at timestamp_ntz, body string, genre_id int, block int, batch int",
    "pages": "page_no int, n_games bigint, genre_id int, block int",
    "games": (
        "type string, page_no int, pos int, name string, star double, rating double, platforms string, "
        "n_ratings bigint, genres string, content string, genre_id int, block int"
    ),
    "quarantine": "genre_id int, page_no int, fetched_at timestamp_ntz, body string, reason string, batch int",
}


def _block() -> F.Column:
    return F.floor(F.col("page_no") / F.lit(PAGE_BLOCK)).cast("int")


def _write_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def _stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    return spark.read.schema(STORED[table]).parquet(f"{store}/{table}")


def _with_markers(df: DataFrame, blocks: DataFrame) -> DataFrame:
    keys = {"genre_id", "block"}
    markers = blocks.select(
        *[F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in df.dtypes]
    )
    return df.unionByName(markers)


def merge_fetch_batch(fetches: DataFrame, genres: DataFrame, store: str, batch_id: int) -> None:
    """Merge one batch of raw fetches (``listing_pages`` layout) into the store."""
    parsed = plan.parse_fetches(fetches.select("genre_id", "page_no", "fetched_at", "body")).persist()
    try:
        _merge_parsed(parsed, genres, store, batch_id)
    finally:
        parsed.unpersist()


def _merge_parsed(parsed: DataFrame, genres: DataFrame, store: str, batch_id: int) -> None:
    spark = parsed.sparkSession
    bad = parsed.where(~F.col("valid")).select("genre_id", "page_no", "fetched_at", "body", "reason")
    _write_partitions(bad.withColumn("batch", F.lit(batch_id)), f"{store}/quarantine", ["batch"])

    latest = plan.latest_valid_bodies(parsed).select("*", _block().alias("block"), F.lit(batch_id).alias("batch"))
    _write_partitions(latest.repartition(*BLOCK), f"{store}/page_log", ["genre_id", "block", "batch"])
    log = _stored(spark, store, "page_log")
    touched = log.where(F.col("batch") == batch_id).select("genre_id", "block").distinct()
    history = log.join(touched, BLOCK, "left_semi")
    current = plan.latest_valid_bodies(
        history.select("genre_id", "page_no", "fetched_at", "body", F.lit(True).alias("valid"))
    )
    chosen = plan.choose_pages(plan.parse_fetches(current)).withColumn("block", _block()).persist()
    try:
        sizes = chosen.select("genre_id", "block", "page_no", "n_games")
        games = plan.page_games(chosen, genres).drop("id").withColumn("block", _block())
        _write_partitions(_with_markers(sizes, touched).repartition(*BLOCK), f"{store}/pages", BLOCK)
        _write_partitions(_with_markers(games, touched).repartition(*BLOCK), f"{store}/games", BLOCK)
    finally:
        chosen.unpersist()


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The merged catalog in the ingestion layout, games numbered along their genre."""
    sizes = _stored(spark, store, "pages").where(F.col("page_no").isNotNull())
    games = _stored(spark, store, "games").where(F.col("page_no").isNotNull())
    offsets = plan.page_offsets(sizes)
    numbered = games.join(offsets, on=["genre_id", "page_no"], how="inner")
    return numbered.withColumn("id", (F.col("first_id") + F.col("pos")).cast("bigint")).select(
        *plan.INGESTED_COLUMNS
    )


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Every fetch quarantined so far, with the batch that brought it."""
    return _stored(spark, store, "quarantine")


def start_page_stream(
    spark: SparkSession,
    source: str,
    genres: DataFrame,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream fetch files (parquet in the ``listing_pages`` layout) from ``source`` into the
    store, one merge per micro-batch.  Progress lives in ``checkpoint``: a restarted query
    resumes after the last committed batch, and a replayed batch rewrites only its own
    partitions."""
    reader = spark.readStream.schema(LISTING_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fetches = reader.parquet(source)
    writer = fetches.writeStream.foreachBatch(lambda df, batch_id: merge_fetch_batch(df, genres, store, batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
