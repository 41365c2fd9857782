"""Word vectors: nearest words by cosine and document embedding.

Vectors come from :mod:`playlens.plans.skipgram` as a table ``(word, vector)``.

Nearest words (:func:`nearest_words`) are exact without comparing every pair: vectors are
scaled to unit length, where ranking by cosine is ranking by Euclidean distance, and
bucketed into a grid of cubes of side ``h``.  A word compares itself with the words in
its own and the neighbouring cubes; every word outside them is farther than ``h``, so
when the ``k``-th nearest candidate lies within ``h`` the answer is exact, ties included.
Words still open are retried on a grid twice as coarse, until one cube spans the sphere.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.text import normalize_word
from playlens.operators.lookup import salted_join
from playlens.plans.skipgram import UNIT, whole
from playlens.session import scratch_path

# Target words per grid cube at the finest level, and the most a cube may hold before
# the grid is refined further.
CELL_TARGET = 8
CELL_LIMIT = 2048
FINEST_LEVEL = -30
# Safety margin on the distance test, far above the rounding error of unit vectors.
MARGIN = 1e-9


def embed(vectors: DataFrame, docs: DataFrame, keep: list[str], tokens: str = "tokens", size: int = 3) -> DataFrame:
    """``keep`` plus ``vector``: the sum of the vectors of a document's known tokens (every
    occurrence) over the number of all its tokens; zeros for no tokens or none known.

    Tokens are joined with the vector table, so a model of any size works, and summed as whole numbers of 2 ** -30.  Where Spark
    broadcasts the table, sums are formed before anything is shuffled, so only one row per document moves.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("__row"), *keep, F.greatest(F.size(tokens), F.lit(0)).alias("__n"), F.col(tokens).alias("__tokens"))
    words = rows.select("__row", *keep, "__n", F.explode_outer("__tokens").alias("word"))
    found = salted_join(words, vectors.select("word", F.col("vector").alias("__vector")), "word", ["__row"], "left")
    sums = [F.coalesce(F.sum(whole(F.col("__vector")[i])), F.lit(0)).alias(f"__{i}") for i in range(size)]
    totals = found.groupBy("__row", *keep, "__n").agg(*sums)
    mean = lambda i: F.col(f"__{i}") / (F.greatest("__n", F.lit(1)) * F.lit(float(UNIT)))
    return totals.select(*keep, F.array(*(mean(i) for i in range(size))).alias("vector"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two equal-length arrays (null when either has zero length)."""
    return F.try_divide(_dot(a, b), _norm(a) * _norm(b))


def synonyms(vectors: DataFrame, word: str, k: int = 10) -> DataFrame:
    """The ``k`` other words closest to ``word`` by cosine, ranked from 1 (ties by word).

    Only the query vector reaches the driver; scoring is a projection over the vector
    table and the top ``k`` a global ``TakeOrderedAndProject``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query = normalize_word(word)
    found = vectors.where(F.col("word") == F.lit(query)).select("vector").limit(2).collect()
    if not found:
        raise KeyError(f"word {query!r} has no trained vector; it occurs too rarely or not at all in the corpus")
    target = F.array(*[F.lit(float(x)) for x in found[0].vector])
    if not any(found[0].vector):
        raise ValueError(f"word {query!r} has a zero vector, so no cosine is defined")
    scored = vectors.where((F.col("word") != F.lit(query)) & (_norm(F.col("vector")) > 0)).select(
        "word", cosine(target, F.col("vector")).alias("similarity")
    )
    top = scored.orderBy(F.col("similarity").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("similarity").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "similarity")


def _start_level(units: DataFrame, n_words: int, dim: int) -> int:
    """The finest grid level worth starting from: about ``CELL_TARGET`` words per cube on
    the unit sphere, refined while some cube holds more than ``CELL_LIMIT`` directions."""
    if n_words <= CELL_TARGET or dim < 2:
        return 1
    side = (4.0 * math.pi * CELL_TARGET / n_words) ** (1.0 / (dim - 1))
    level = max(FINEST_LEVEL, min(1, math.floor(math.log2(side))))
    while level > FINEST_LEVEL:
        # Distinct directions, not words: refining never separates identical vectors.
        per_cube = units.groupBy(_cell(level).alias("cell")).agg(F.count_distinct("u").alias("n"))
        busiest = per_cube.agg(F.max("n")).first()[0]
        if busiest <= CELL_LIMIT:
            break
        level -= 1
    return level


def _cell(level: int) -> Column:
    """The grid cube of a unit vector ``u`` at ``level`` (cube side ``2**level``)."""
    h = 2.0**level
    return F.transform("u", lambda x: F.floor(x / F.lit(h)))


def _is_settled() -> Column:
    # Partition values are read back as text.
    return F.col("settled").cast("string") == F.lit("true")


def nearest_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """For every word, its ``k`` nearest other words by cosine: ``(word, rank, neighbour,
    similarity)``, ties by neighbour.  Words with a zero vector take no part."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    base = scratch_path(spark, "nearest-words")
    norm = _norm(F.col("vector"))
    units = vectors.where(norm > 0).select(
        "word", "vector", F.transform("vector", lambda x: x / norm).alias("u")
    )
    units.write.parquet(f"{base}/units")
    units = spark.read.parquet(f"{base}/units")
    n_words = units.count()
    if n_words == 0:
        return spark.createDataFrame([], "word string, rank int, neighbour string, similarity double")
    dim = units.select(F.max(F.size("u"))).first()[0]
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in itertools.product((-1, 0, 1), repeat=dim)])

    level = _start_level(units, n_words, dim)
    pending = units.select("word")
    while True:
        h = 2.0**level
        final = h >= 2.0
        points = units.select(_cell(level).alias("cell"), F.col("word").alias("neighbour"), F.col("vector").alias("nv"))
        queries = units.join(pending, "word", "left_semi").select(
            "word", "vector", F.explode(F.transform(offsets, lambda o: F.zip_with(_cell(level), o, lambda c, d: c + d))).alias("cell")
        )
        pairs = queries.join(points, "cell").where(F.col("word") != F.col("neighbour")).select(
            "word", "neighbour", cosine(F.col("vector"), F.col("nv")).alias("similarity")
        )
        order = Window.partitionBy("word").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
        top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # A word is settled when it has k candidates and the k-th lies within the cube side.
        per_word = Window.partitionBy("word")
        worst = F.min("similarity").over(per_word)
        reach = F.sqrt(F.greatest(F.lit(0.0), F.lit(2.0) - F.lit(2.0) * worst))
        settled = F.lit(final) | ((F.count(F.lit(1)).over(per_word) == k) & (reach <= F.lit(h - MARGIN)))
        path = f"{base}/levels/level={level - FINEST_LEVEL}"
        top.select("word", "rank", "neighbour", "similarity", settled.alias("settled")).write.partitionBy("settled").parquet(path)
        solved = spark.read.parquet(path).where(_is_settled()).select("word").distinct()
        pending = pending.join(solved, "word", "left_anti")
        if final or pending.isEmpty():
            break
        level += 1
    result = spark.read.parquet(f"{base}/levels").where(_is_settled())
    return result.select("word", F.col("rank").cast("int"), "neighbour", "similarity")
