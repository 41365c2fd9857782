"""Review-text jobs over the catalog review corpus and the user reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.functions.text import segment_text
from playlens.plans import catalog as catalog_plan
from playlens.plans import corpus as plan
from playlens.plans import new_words, regroup
from playlens.plans import reviews as review_plan
from playlens.session import scratch_path
from playlens.sources.csv_io import read_review_corpus, write_review_corpus, write_text_lines
from playlens.sources.tables import read_table


def _pattern(spark: SparkSession, tables: str) -> str:
    return plan.lexicon_pattern(read_table(spark, tables, "lexicon"))


def _games(spark: SparkSession, tables: str) -> DataFrame:
    return catalog_plan.load_catalog(read_table(spark, tables, "catalog_rows"), read_table(spark, tables, "genre_labels"))


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return _games(spark, tables).select("file_no", "id", "content")


def segment_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Dictionary tokens of every user review row."""
    return plan.segment_reviews(read_table(spark, tables, "user_reviews"), _pattern(spark, tables))


def tokenize_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Letter-and-digit runs of every user review row."""
    return plan.tokenize_reviews(read_table(spark, tables, "user_reviews"))


def user_review_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies over the distinct user review rows."""
    return plan.user_review_word_count(read_table(spark, tables, "user_reviews"), _pattern(spark, tables))


def export_review_corpus(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the catalog review corpus (one CSV folder per genre file) and read it back."""
    folder = output or scratch_path(spark, "review-corpus")
    write_review_corpus(_corpus(spark, tables), folder)
    return read_review_corpus(spark, folder)


def review_word_count(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Export the corpus, count its segmented words from the exported files, write one
    ``(word,n)`` text line per word, and return the counts."""
    folder = output or scratch_path(spark, "review-word-count")
    corpus = export_review_corpus(spark, tables, f"{folder}/corpus")
    counts = plan.review_word_count(corpus, _pattern(spark, tables))
    counts.write.parquet(f"{folder}/counts")
    stored = spark.read.parquet(f"{folder}/counts")
    write_text_lines(stored, "line", f"{folder}/lines")
    return stored


def genre_top_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Per genre, the most frequent review words."""
    return plan.genre_top_words(_corpus(spark, tables), read_table(spark, tables, "genre_labels"), _pattern(spark, tables), k)


def term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Term counts per catalog review document."""
    games = _games(spark, tables)
    return plan.term_frequency(catalog_plan.document_index(games), games, _pattern(spark, tables))


def tf_idf(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF weights over the whole catalog review corpus."""
    games = _games(spark, tables)
    index = catalog_plan.document_index(games)
    return plan.tf_idf(plan.term_frequency(index, games, _pattern(spark, tables)), games.count())


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct words per genre and overall, with exact token counts."""
    return plan.approx_vocabulary_size(_corpus(spark, tables), _pattern(spark, tables))


def approx_top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The most frequent words over the distinct user reviews."""
    return plan.approx_top_words(user_review_word_count(spark, tables), k)


def load_user_reviews(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Type the raw reviews, write the typed table and return it as read back."""
    folder = output or scratch_path(spark, "user-reviews")
    review_plan.load_user_reviews(read_table(spark, tables, "user_reviews")).write.parquet(folder)
    return spark.read.parquet(folder)


def preview_reviews(spark: SparkSession, tables: str, n: int = 20, width: int = 30) -> DataFrame:
    """The first reviews by id, cut to a preview width."""
    return review_plan.preview_reviews(read_table(spark, tables, "user_reviews"), n, width)


def review_month_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews, reviewers and mean rating per posting month of the typed reviews."""
    return review_plan.review_month_profile(review_plan.load_user_reviews(read_table(spark, tables, "user_reviews")))


def reviewer_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per account activity and share of all typed reviews."""
    return review_plan.reviewer_activity(review_plan.load_user_reviews(read_table(spark, tables, "user_reviews")))


def rating_keywords(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Per star rating, the words that most set its reviews apart."""
    reviews = review_plan.load_user_reviews(read_table(spark, tables, "user_reviews")).where("rating is not null")
    folder = scratch_path(spark, "rated-tokens")
    reviews.select("rating", segment_text("content", _pattern(spark, tables)).alias("tokens")).write.parquet(folder)
    return plan.keywords(spark.read.parquet(folder), "rating", k)


def genre_review_length_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens each genre's catalog reviews have."""
    return plan.review_length_profile(_corpus(spark, tables), read_table(spark, tables, "genre_labels"), _pattern(spark, tables))


def word_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Strings in the user reviews that behave like words, and whether the lexicon has them."""
    reviews = review_plan.load_user_reviews(read_table(spark, tables, "user_reviews"))
    return new_words.word_candidates(reviews, read_table(spark, tables, "lexicon"))


def regroup_games_by_review(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """The group of games whose reviews are most like each game's own, starting from the genres."""
    return regroup.regroup_by_review(_games(spark, tables), read_table(spark, tables, "genre_labels"), _pattern(spark, tables), steps)
