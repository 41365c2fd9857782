"""Listing-page ingestion jobs over ``listing_pages`` and ``genre_labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.plans import catalog as catalog_plan
from playlens.plans import ingest as plan
from playlens.session import scratch_path
from playlens.sources.csv_io import write_partitioned_csv
from playlens.sources.tables import read_table


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return plan.parse_fetches(read_table(spark, tables, "listing_pages"))


def ingested(spark: SparkSession, tables: str) -> DataFrame:
    """The typed games of the chosen fetches (no files written)."""
    chosen = plan.choose_pages(_parsed(spark, tables))
    return plan.ingest_games(chosen, read_table(spark, tables, "genre_labels"))


def write_ingested(games: DataFrame, folder: str) -> str:
    """Write the typed games as a parquet table and as CSV with a header, one folder per
    genre named ``category=`` + label without ``/``; returns the parquet path."""
    table = f"{folder}/games"
    games.write.parquet(table)
    stored = games.sparkSession.read.parquet(table)
    write_partitioned_csv(stored.withColumn("category", plan.category_slug(stored["type"], "")), f"{folder}/csv", "category")
    return table


def ingest_listing_pages(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Ingest the fetches, write the catalog (parquet and per-genre CSV) and the quarantine of unusable
    fetches beside it, return the catalog.  Every fetch is read and parsed once."""
    folder = output or scratch_path(spark, "ingested")
    staged = scratch_path(spark, "parsed-fetches")
    _parsed(spark, tables).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    plan.quarantine_bad_pages(parsed).write.parquet(f"{folder}/quarantine")
    games = plan.ingest_games(plan.choose_pages(parsed), read_table(spark, tables, "genre_labels"))
    return spark.read.parquet(write_ingested(games, folder))


def quarantine_bad_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Fetches whose body is not a usable listing page."""
    return plan.quarantine_bad_pages(_parsed(spark, tables))


def ingest_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Running share of each genre's announced total received page by page."""
    return plan.ingest_coverage(plan.choose_pages(_parsed(spark, tables)))


def crawl_shortfall(spark: SparkSession, tables: str) -> DataFrame:
    """Announced versus received games and missing pages per requested genre."""
    parsed = _parsed(spark, tables)
    return plan.crawl_shortfall(parsed, plan.choose_pages(parsed), read_table(spark, tables, "genre_labels"))


def pages_to_report(spark: SparkSession, tables: str, threshold: int = 100) -> DataFrame:
    """The catalog report computed from the ingested listing pages."""
    genres = read_table(spark, tables, "genre_labels")
    games = plan.report_games(ingested(spark, tables), genres)
    return catalog_plan.catalog_report(games, genres, threshold)


def append_catalog_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The CSV catalog and the ingested games as one table, duplicates kept."""
    genres = read_table(spark, tables, "genre_labels")
    csv_games = catalog_plan.load_catalog(read_table(spark, tables, "catalog_rows"), genres)
    return plan.append_catalog_batches(csv_games, ingested(spark, tables))
