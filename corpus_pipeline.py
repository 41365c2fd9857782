"""From raw documents to token ids: filter, deduplicate, mix, encode.

Each stage takes the documents that the stage before it kept, and all but the last return the same
columns.  :func:`run` writes every stage's result under the session's checkpoint folder and reads
it back, so that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import bpe, exact, jaccard, jobs, mixing, quality
from playlens.session import scratch_path
from playlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return docs.where(quality.scorer(jobs.quality_model(spark, sf_dir), spark) >= jobs.QUALITY_THRESHOLD)


def _of_row(rows: DataFrame) -> Column:
    """Whether a document is the one that a row of ``(__id, __version)`` names."""
    return F.col("doc_id").eqNullSafe(rows["__id"]) & (exact.text_version() == rows["__version"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep one row, of those with the largest id.  A row without an id
    stays only where no equal text has one."""
    names = [F.col("doc_id").alias("__id"), F.col("version").alias("__version")]
    base = scratch_path(spark, "copies")
    exact.versioned_groups(docs).where("not kept").select(*names).write.parquet(f"{base}/other-ids")
    # Rows that are equal in id and text too are rare, and only their texts move to be compared.
    rows = docs.select("doc_id", exact.text_version().alias("version")).groupBy("doc_id", "version").count()
    rows.where("count > 1").select(*names).write.parquet(f"{base}/same-id")
    copies, repeated = spark.read.parquet(f"{base}/other-ids"), spark.read.parquet(f"{base}/same-id")
    rest = docs.join(copies, _of_row(copies), "left_anti")
    once = rest.join(repeated, _of_row(repeated), "left_semi").withColumn("__version", exact.text_version())
    once = once.dropDuplicates(["doc_id", "__version"]).drop("__version")
    return rest.join(repeated, _of_row(repeated), "left_anti").unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id; different texts under one id are
    different documents.  One without an id stays only where no near copy has one."""
    # In this order the smallest of a group is the one that stays.
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", exact.text_version().alias("version"))
    groups = jaccard.similar_groups(docs.select(document.alias("document"), "text"), id_col="document")
    path = scratch_path(spark, "near-copies")
    names = [F.col("doc_id.doc_id").alias("__id"), F.col("doc_id.version").alias("__version")]
    groups.where("component_id != doc_id").select(*names).write.parquet(path)
    copies = spark.read.parquet(path)
    return docs.join(copies, _of_row(copies), "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their target shares of tokens; none is dropped."""
    return mixing.repeat_to_mix(docs, jobs.LANGUAGE_TARGETS, domain_col="lang")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    return bpe.encode(docs, jobs.tokenizer()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("language mix", mix_languages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
