"""Exact duplicate documents by naming blocks of text.

Texts are cut into blocks of equal length.  All blocks of the corpus are sorted and equal blocks
get one whole number as their name; then every two neighbouring names of a document form a
block of the next level, which is sorted and named in the same way, until each document has one
name left.  Two documents are equal exactly when they have the same number of blocks and the
same last name: names stand for content and never collide, as hashes could.

Each level is one range sort over (block, document, place), so a block that a third of all
documents share spreads over as many tasks as its rows need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.naming import dense_names
from playlens.session import scratch_path

BLOCK_CHARS = 1024


def text_version(text_col: str = "text") -> Column:
    """Tells apart different texts under one id; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def text_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, version, n_blocks, name)``: two documents have equal (n_blocks, name) exactly when
    their texts are equal.  A null text counts as empty.  ``version`` is :func:`text_version`; rows that
    are equal in id and text give one row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text_version(text_col).alias("version"), text.alias("text"))
    pieces = texts.select("doc_id", "version", F.expr(f"regexp_extract_all(text, '(?s).{{1,{block}}}', 0)").alias("pieces"))
    cut = pieces.select("doc_id", "version", F.greatest(F.size("pieces"), F.lit(1)).alias("n_blocks"), F.posexplode_outer("pieces").alias("at", "piece"))
    rows = cut.select("doc_id", "version", "n_blocks", F.coalesce("at", F.lit(0)).alias("at"), F.coalesce("piece", F.lit("")).alias("piece"))
    rows = rows.withColumn("left", F.col("n_blocks"))
    refs, keys, levels = ["doc_id", "version", "at"], ["piece"], []
    while True:
        named = dense_names(rows, keys, refs, keep=["n_blocks", "left"])
        levels.append(named.where("left = 1").select("doc_id", "version", "n_blocks", "name"))
        unfinished = named.where("left > 1")
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, levels).distinct()
        pair, second = F.floor(F.col("at") / 2).cast("int"), F.col("at") % 2 == 1
        rows = unfinished.groupBy("doc_id", "version", "n_blocks", "left", pair.alias("at")).agg(
            F.max(F.when(~second, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("b"),
        )
        rows = rows.withColumn("left", F.ceil(F.col("left") / 2).cast("int"))
        keys = ["a", "b"]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`versioned_groups` without the version."""
    return versioned_groups(docs, id_col, text_col).drop("version")


def versioned_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, version, keep_id, group_size, kept)`` of every document: of equal texts the one with the
    largest id stays (a null id only where all ids of the group are null).  Rows that are equal in
    id and text count once."""
    spark = docs.sparkSession
    names = text_names(docs, id_col, text_col)
    # Only texts that occur again need the join; the groups are written first, so that Spark can
    # split a group that holds a large part of all documents.
    path = scratch_path(spark, "text-groups")
    groups = names.groupBy("n_blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups.where("group_size > 1").write.parquet(path)
    joined = names.join(spark.read.parquet(path), ["n_blocks", "name"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id", "version", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept")
    )
