"""Word-vector jobs: training on review corpora, nearest words and review embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.text import segment_text
from playlens.plans import catalog as catalog_plan
from playlens.plans import corpus as corpus_plan
from playlens.plans import reviews as review_plan
from playlens.plans import skipgram
from playlens.plans import vectors as plan
from playlens.session import scratch_path
from playlens.sources.tables import read_table


def _pattern(spark: SparkSession, tables: str) -> str:
    return corpus_plan.lexicon_pattern(read_table(spark, tables, "lexicon"))


def genre_corpus(spark: SparkSession, tables: str, pattern: str, file_nos: Sequence[int] = (1,)) -> DataFrame:
    """Segmented reviews of the catalog games in the given genre files, one document each."""
    games = catalog_plan.load_catalog(read_table(spark, tables, "catalog_rows"), read_table(spark, tables, "genre_labels"))
    chosen = games.where(F.col("file_no").isin(list(file_nos)))
    return chosen.select(segment_text("content", pattern).alias("tokens"))


def review_corpus(spark: SparkSession, tables: str, pattern: str) -> DataFrame:
    """Segmented text of the typed user reviews (exact repeats once), keyed by content_id."""
    reviews = review_plan.load_user_reviews(read_table(spark, tables, "user_reviews"))
    return reviews.select("content_id", segment_text("content", pattern).alias("tokens"))


def _train(docs: DataFrame, folder: str) -> DataFrame:
    """Segment once, into a scratch table, and train on it."""
    tokens = scratch_path(docs.sparkSession, "segmented")
    docs.select("tokens").write.parquet(tokens)
    return skipgram.train(docs.sparkSession.read.parquet(tokens), folder)


def train_word_vectors(spark: SparkSession, tables: str, file_nos: Sequence[int] = (1,), model_folder: str | None = None) -> DataFrame:
    """The vector of every word seen at least five times in the chosen genre's reviews, as saved under ``model_folder``."""
    return _train(genre_corpus(spark, tables, _pattern(spark, tables), file_nos), model_folder or scratch_path(spark, "word-vectors"))


def train_review_vectors(spark: SparkSession, tables: str, model_folder: str | None = None) -> DataFrame:
    """The vector of every word seen at least five times in the user reviews, as saved under ``model_folder``."""
    return _train(review_corpus(spark, tables, _pattern(spark, tables)), model_folder or scratch_path(spark, "review-vectors"))


def most_frequent_word(spark: SparkSession, tables: str, vectors: DataFrame, file_nos: Sequence[int] = (1,)) -> str:
    """The vocabulary word occurring most often in the training corpus (ties by word)."""
    docs = genre_corpus(spark, tables, _pattern(spark, tables), file_nos)
    counts = corpus_plan.word_counts(docs).join(vectors.select("word"), "word", "left_semi")
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(1).collect()
    if not top:
        raise ValueError("the corpus has no word with a trained vector")
    return top[0].word


def word_synonyms(spark: SparkSession, tables: str, word: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` words closest by cosine to ``word`` (by default the corpus' most frequent
    word with a vector)."""
    vectors = train_word_vectors(spark, tables)
    query = word if word is not None else most_frequent_word(spark, tables, vectors)
    return plan.synonyms(vectors, query, k)


def all_word_synonyms(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest words of every word with a trained vector."""
    return plan.nearest_words(train_word_vectors(spark, tables), k)


def embed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every typed user review embedded as the mean of its words' genre-trained vectors."""
    vectors = train_word_vectors(spark, tables)
    return plan.embed(vectors, review_corpus(spark, tables, _pattern(spark, tables)), ["content_id"])
