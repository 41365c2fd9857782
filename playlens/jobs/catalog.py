"""Catalog report jobs over the stored per-genre catalog (``catalog_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs.ingest import ingested
from playlens.plans import catalog as plan
from playlens.plans import crawls, mentions, related
from playlens.plans.reviews import load_user_reviews
from playlens.sources.csv_io import read_catalog_files
from playlens.sources.tables import read_table


def _games(spark: SparkSession, tables: str) -> DataFrame:
    return plan.load_catalog(read_table(spark, tables, "catalog_rows"), read_table(spark, tables, "genre_labels"))


def load_catalog_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The typed games of every genre file, keyed by (file_no, id), header lines dropped."""
    return _games(spark, tables)


def load_catalog_folder(spark: SparkSession, folder: str, genres: DataFrame) -> DataFrame:
    """The same, read from the genres' CSV files (``file_no=<n>`` folders) in one pass."""
    return plan.load_catalog(read_catalog_files(spark, folder), genres)


def genre_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Games per genre, including genres without games."""
    return plan.genre_sizes(_games(spark, tables), read_table(spark, tables, "genre_labels"))


def rank_genres(spark: SparkSession, tables: str) -> DataFrame:
    """Genres by size, largest first, with a rank."""
    return plan.rank_genres(genre_sizes(spark, tables))


def popular_game_count(spark: SparkSession, tables: str, threshold: int = 100) -> DataFrame:
    """Per genre, games with more than ``threshold`` raters (zeros reported)."""
    return plan.popular_game_count(_games(spark, tables), read_table(spark, tables, "genre_labels"), threshold)


def popular_games(spark: SparkSession, tables: str, threshold: int = 100) -> DataFrame:
    """Games with more than ``threshold`` raters."""
    return plan.popular_games(_games(spark, tables), threshold)


def platform_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per genre, games per whole platforms value."""
    return plan.platform_counts(_games(spark, tables))


def top_platforms(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Per genre, the k most frequent platforms values."""
    return plan.top_platforms(plan.platform_counts(_games(spark, tables)), k)


def top_games_by_raters(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per genre, the k games with the most raters."""
    return plan.top_games_by_raters(_games(spark, tables), k)


def top_games_by_stars(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per genre, the k games with the highest star score."""
    return plan.top_games_by_stars(_games(spark, tables), k)


def catalog_report(spark: SparkSession, tables: str, threshold: int = 100) -> DataFrame:
    """The one-row-per-genre catalog report."""
    return plan.catalog_report(_games(spark, tables), read_table(spark, tables, "genre_labels"), threshold)


def catalog_parse_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric cells that are present but not numbers."""
    return plan.catalog_parse_errors(plan.raw_games(read_table(spark, tables, "catalog_rows")))


def games_in_several_genres(spark: SparkSession, tables: str) -> DataFrame:
    """Titles listed in more than one genre file."""
    return plan.games_in_several_genres(_games(spark, tables))


def document_index(spark: SparkSession, tables: str) -> DataFrame:
    """Dense 0-based document numbers for the catalog review corpus."""
    return plan.document_index(_games(spark, tables))


def split_train_test(spark: SparkSession, tables: str, seed: int = 11, train_share: int = 60) -> DataFrame:
    """Seeded, partition-independent train/test assignment of the review documents."""
    return plan.split_train_test(document_index(spark, tables), seed, train_share)


def genre_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rating and star statistics per genre."""
    return plan.genre_rating_summary(_games(spark, tables), read_table(spark, tables, "genre_labels"))


def genre_rating_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate rating and star quartiles per genre."""
    return plan.genre_rating_quantiles(_games(spark, tables), read_table(spark, tables, "genre_labels"))


def platform_top_games(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per single platform, the games with the most raters."""
    return plan.platform_top_games(_games(spark, tables), k)


def catalog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What the fresh crawl changed in each genre of the older catalog."""
    return crawls.catalog_changes(_games(spark, tables), ingested(spark, tables), read_table(spark, tables, "genre_labels"))


def game_master(spark: SparkSession, tables: str) -> DataFrame:
    """Both crawls as one row per game."""
    return crawls.game_master(_games(spark, tables), ingested(spark, tables), read_table(spark, tables, "genre_labels"))


def game_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog's games that user reviews talk about, how often, and how those reviews rate."""
    return mentions.game_mentions(load_user_reviews(read_table(spark, tables, "user_reviews")), _games(spark, tables))


def related_games(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For every game, those that the same reviewers talk about."""
    return related.related_games(load_user_reviews(read_table(spark, tables, "user_reviews")), _games(spark, tables), k)
