"""Skip-gram word vectors, trained on a table of word pairs.

A skip-gram model with one negative sample per pair gives words that occur near each other a high inner product and
random pairs a low one.  Its logistic loss is taken to second order, and negatives are not drawn but taken in
expectation over all words.  What is left is a least-squares problem per word: the best vector of a word follows from
sums over the words around it, and the best inner product of two words is ``2 * tanh(pmi / 2)``, with ``pmi`` their pointwise mutual
information.  Training solves for all words given the vectors of their neighbours, a few times over.

Each step is a join of the pair table with the vectors and one aggregation, so neither vocabulary nor vectors ever sit on
the driver.  Vectors are multiples of 2 ** -30 and sums are taken over whole numbers, so the result does not depend on
the order or partitioning of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import explode_tokens
from playlens.session import scratch_path

UNIT = 1 << 30
STEPS = 4
BLOCK_TOKENS = 2_000_000
RIDGE = 1e-3  # keeps the vector of a word with a single neighbour finite


def whole(x: Column) -> Column:
    """A number in units of 2 ** -30, which adds up the same in any order; halves are rounded away from zero."""
    units = x * F.lit(float(UNIT))
    cut = units.cast("bigint")
    return cut + ((units - cut) * 2).cast("bigint")


def _count_near(tokens: pa.ChunkedArray, window: int) -> pa.RecordBatch:
    """``(a, b, n)`` of some documents, with one row per two words in a fixed order."""
    column = tokens.combine_chunks()
    flat = column.flatten().dictionary_encode()
    names, ids = flat.dictionary, flat.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    document = np.repeat(np.arange(len(column)), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
    codes, counts = [], []
    for d in range(1, window + 1):
        left, right = ids[:-d], ids[d:]
        near = (document[:-d] == document[d:]) & (left >= 0) & (right >= 0)
        code = (np.minimum(left, right) * len(names) + np.maximum(left, right))[near]
        codes.append(code)
        counts.append(np.full(len(code), window + 1 - d))
    sums = pd.Series(np.concatenate(counts)).groupby(np.concatenate(codes), sort=False).sum()
    a, b = np.divmod(sums.index.to_numpy(dtype=np.int64), max(len(names), 1))
    words = [names.take(pa.array(x)) for x in (a, b)]
    return pa.RecordBatch.from_arrays([*words, pa.array(sums.to_numpy(dtype=np.int64))], names=["a", "b", "n"])


def word_pairs(docs: DataFrame, tokens: str = "tokens", window: int = 5) -> DataFrame:
    """``(word, other, n)``: how often two words stand within ``window`` words of each other, in either order; neighbours
    count ``window`` times and the farthest pairs once.

    Pairs are counted for about ``BLOCK_TOKENS`` words at a time before they become rows, so that frequent pairs cost little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0))
            size += len(batch.column(0).flatten())
            if size >= BLOCK_TOKENS:
                yield from _slices(_count_near(pa.chunked_array(held), window))
                held, size = [], 0
        if held:
            yield from _slices(_count_near(pa.chunked_array(held), window))

    near = docs.select(F.col(tokens).cast("array<string>")).mapInArrow(run, "a string, b string, n bigint")
    # Either order may come from another block, where words got their places anew.
    counts = near.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("n").alias("n"))
    ways = F.array(*(F.struct(F.col(x).alias("word"), F.col(y).alias("other"), (F.col("n") * F.when(F.col("a") == F.col("b"), 2).otherwise(1)).alias("n")) for x, y in ("ab", "ba")))
    return counts.select(F.inline(F.when(F.col("a") == F.col("b"), F.slice(ways, 1, 1)).otherwise(ways)))


def _slices(counts: pa.RecordBatch, rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(counts), rows):
        yield counts.slice(start, rows)


def _solver(mean: np.ndarray, square: np.ndarray, size: int):
    """Each word's best vector from its sums: ``(word, share, start, sums)`` to ``(word, share, vector)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = np.triu_indices(size)
        for batch in batches:
            known = batch.column("sums").is_valid().to_numpy(zero_copy_only=False)
            vectors = batch.column("start").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).copy()
            sums = batch.column("sums").drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, size + len(at[0])) / UNIT
            around = np.zeros((len(sums), size, size))
            around[:, at[0], at[1]] = around[:, at[1], at[0]] = sums[:, size:]
            if len(sums):
                vectors[known] = np.linalg.solve(around + square + RIDGE * np.eye(size), 2 * (sums[:, :size] - mean)[:, :, None])[:, :, 0]
            flat = pa.array((np.round(vectors * UNIT) / UNIT).ravel())
            lists = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * size, flat)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("share"), lists], names=["word", "share", "vector"])

    return run


def train(docs: DataFrame, folder: str, tokens: str = "tokens", size: int = 3, min_count: int = 5, window: int = 5, seed: int = 11, steps: int = STEPS) -> DataFrame:
    """Train on documents, save the vectors under ``folder`` and return them as ``(word, vector)``.

    One row per token that occurs at least ``min_count`` times, with ``size`` finite values.  A word that stands near no
    other frequent word keeps its random start.  No document is cut.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "skip-gram")
    counts = explode_tokens(docs, tokens).groupBy("word").count().where(F.col("count") >= min_count)
    counts.select("word").write.parquet(f"{base}/words")
    words = spark.read.parquet(f"{base}/words")
    pairs = word_pairs(docs, tokens, window).join(words, "word", "left_semi")
    pairs.join(words.withColumnRenamed("word", "other"), "other", "left_semi").write.parquet(f"{base}/counts")
    counted = spark.read.parquet(f"{base}/counts")
    totals = counted.groupBy("word").agg(F.sum("n").alias("total"))
    everything = counted.agg(F.sum("n")).first()[0] or 1
    # The share of a neighbour among all that a word has.
    counted.join(totals, "word").select("word", "other", (F.col("n") / F.col("total")).alias("part")).write.parquet(f"{base}/pairs")
    shares = spark.read.parquet(f"{base}/pairs")

    start = F.array(*(F.pmod(F.xxhash64("word", F.lit(seed), F.lit(i)), F.lit(UNIT)) / F.lit(float(UNIT)) - 0.5 for i in range(size)))
    vectors = words.join(totals, "word", "left").select("word", (F.coalesce("total", F.lit(0)) / F.lit(float(everything))).alias("share"), start.alias("vector"))
    at = [(i, j) for i in range(size) for j in range(i, size)]

    def sums(weight: Column, vector: Column) -> list[Column]:
        single = [F.sum(whole(weight * vector[i])) for i in range(size)]
        return single + [F.sum(whole(weight * vector[i] * vector[j])) for i, j in at]

    for step in range(steps):
        vectors.write.parquet(f"{base}/step-{step}")
        vectors = spark.read.parquet(f"{base}/step-{step}")
        overall = np.array([x or 0 for x in vectors.agg(*sums(F.col("share"), F.col("vector"))).first()]) / UNIT
        square = np.zeros((size, size))
        for (i, j), x in zip(at, overall[size:]):
            square[i, j] = square[j, i] = x
        near = shares.join(vectors.select(F.col("word").alias("other"), "vector"), "other")
        around = near.groupBy("word").agg(F.array(*sums(F.col("part"), F.col("vector"))).alias("sums"))
        given = vectors.join(around, "word", "left").select("word", "share", F.col("vector").alias("start"), "sums")
        vectors = given.mapInArrow(_solver(overall[:size], square, size), "word string, share double, vector array<double>")
    vectors.select("word", "vector").write.parquet(folder)
    return spark.read.parquet(folder)
