"""Review-text classifier jobs: genre from a game's review, star rating from a user review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.text import segment_text
from playlens.jobs import ingest as ingest_jobs
from playlens.plans import catalog as catalog_plan
from playlens.plans import classify as plan
from playlens.plans import corpus as corpus_plan
from playlens.plans import reviews as review_plan
from playlens.session import scratch_path
from playlens.sources.tables import read_table


def _pattern(spark: SparkSession, tables: str) -> str:
    return corpus_plan.lexicon_pattern(read_table(spark, tables, "lexicon"))


def _materialized(docs: DataFrame, name: str) -> DataFrame:
    """Segment once: the documents written to a scratch table under the checkpoint folder
    and read back, so the fit's passes and the predictions all read tokens, not text."""
    folder = scratch_path(docs.sparkSession, name)
    docs.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def genre_documents(spark: SparkSession, tables: str, pattern: str) -> DataFrame:
    """``(doc_id, label, tokens)``: every catalog game with a genre label, its review segmented."""
    games = catalog_plan.load_catalog(read_table(spark, tables, "catalog_rows"), read_table(spark, tables, "genre_labels"))
    index = catalog_plan.document_index(games)
    docs = index.join(games.select("file_no", "id", "type", "content"), on=["file_no", "id"], how="inner")
    return docs.where(F.col("type").isNotNull()).select(
        "doc_id", F.col("type").alias("label"), segment_text("content", pattern).alias("tokens")
    )


def fit_genre_classifier(spark: SparkSession, tables: str) -> tuple[plan.BayesModel, DataFrame]:
    """The genre model fitted on the training games, and its test-row predictions."""
    docs = _materialized(genre_documents(spark, tables, _pattern(spark, tables)), "genre-documents")
    return plan.train_and_predict(docs, "doc_id")


def genre_review_classifier(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Predicted genre and its probability for every held-out catalog game.  Both the predictions and how
    good they are (``evaluation``: precision, recall and accuracy) are written under ``folder``."""
    folder = folder or scratch_path(spark, "genre-predictions")
    fit_genre_classifier(spark, tables)[1].write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    plan.evaluation(predictions).write.parquet(f"{folder}/evaluation")
    return predictions


def genre_classifier_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Per-genre precision and recall on the held-out games, and overall accuracy."""
    folder = scratch_path(spark, "genre-predictions")
    genre_review_classifier(spark, tables, folder)
    return spark.read.parquet(f"{folder}/evaluation")


def score_new_listings(spark: SparkSession, tables: str, model_folder: str | None = None) -> DataFrame:
    """Save the genre model, reload it from its folder and predict every ingested game."""
    model, _ = fit_genre_classifier(spark, tables)
    folder = model_folder or scratch_path(spark, "genre-model")
    model.save(folder)
    reloaded = plan.BayesModel.load(spark, folder)
    games = ingest_jobs.ingested(spark, tables).select(
        "genre_id", "page_no", "pos", "type", segment_text("content", _pattern(spark, tables)).alias("tokens")
    )
    return plan.predict(reloaded, games, ["genre_id", "page_no", "pos", "type"])


def rating_documents(spark: SparkSession, tables: str, pattern: str) -> DataFrame:
    """``(content_id, label, tokens)``: typed user reviews with a rating, segmented."""
    reviews = review_plan.load_user_reviews(read_table(spark, tables, "user_reviews"))
    rated = reviews.where(F.col("rating").isNotNull() & F.col("content_id").isNotNull())
    return rated.select(
        "content_id", F.col("rating").cast("string").alias("label"), segment_text("content", pattern).alias("tokens")
    )


def review_rating_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted star rating and its probability for every held-out user review."""
    docs = _materialized(rating_documents(spark, tables, _pattern(spark, tables)), "rating-documents")
    return plan.train_and_predict(docs, "content_id")[1]
