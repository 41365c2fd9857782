"""Regrouping games by what their reviews say, starting from the genres they are listed in.

Every game moves to the group whose reviews make its own most likely under a naive Bayes model, and the model is then
counted anew.  The tokens are counted once per game; each step joins them with one row of weights per word, so the games never
pass through one task, nor does a vocabulary that is too large for it.  The words of a game stay together: where the weights are
small enough to be sent to every task, a step moves one row of scores per game and not one per word.  Only the groups themselves, as many as genres, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import segment_text
from playlens.operators.lookup import salted_join
from playlens.plans.catalog import genre_by_file
from playlens.plans.corpus import word_counts
from playlens.session import scratch_path

TIE = 1e-6
SENT_WEIGHTS = 4_000_000  # as many weights, of 8 bytes each, are sent to every task


def _step(words: DataFrame, games: DataFrame, groups: list[int], vocabulary: int) -> DataFrame:
    """``(game, now)``: the place in ``groups`` of the group that fits each game best, by the groups that ``games.now`` gives."""
    k = range(len(groups))
    sizes = {r.now: (r.n, r.tokens) for r in games.groupBy("now").agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("tokens")).collect()}
    n_games = sum(n for n, _ in sizes.values())
    inside = words.join(games.select("game", "now"), "game").groupBy("word").agg(*(F.sum(F.when(F.col("now") == c, F.col("n")).otherwise(0)).alias(f"w{c}") for c in k))
    weights = inside.select("word", *(F.log(F.col(f"w{c}") + 1.0).alias(f"w{c}") for c in k))
    small = vocabulary * len(groups) <= SENT_WEIGHTS
    weighted = words.join(F.broadcast(weights), "word") if small else salted_join(words, weights, "word", ["game"])
    fits = weighted.groupBy("game").agg(*(F.sum(F.col("n") * F.col(f"w{c}")).alias(f"w{c}") for c in k))
    scores = []
    for c in k:
        n, tokens = sizes.get(c, (0, 0))
        prior, per_token = math.log((n + 1) / (n_games + len(groups))), math.log(max(tokens + vocabulary, 1))
        scores.append(F.coalesce(f"w{c}", F.lit(0.0)) + F.lit(prior) - F.col("n_tokens") * F.lit(per_token))
    scored = games.join(fits, "game", "left").select("game", F.array(*scores).alias("scores"))
    best = F.array_max("scores")
    return scored.select("game", (F.array_position(F.transform("scores", lambda s: s >= best - TIE), True) - 1).cast("int").alias("now"))


def regroup_by_review(games: DataFrame, genres: DataFrame, pattern: str, steps: int = 10) -> DataFrame:
    """``(file_no, id, name, group_no, group_label)`` of every game after ``steps`` moves of all games at once.

    Groups are named by the file numbers they start from, and stay when they lose all games.  Scores within a millionth of the best are
    ties, which the smallest number wins.  Games without review text go by the sizes of the groups alone.
    """
    spark = games.sparkSession
    base = scratch_path(spark, "regroup")
    tokens = segment_text("content", pattern)
    games.select(F.monotonically_increasing_id().alias("game"), "file_no", "id", "name", tokens.alias("tokens")).write.parquet(f"{base}/games")
    stored = spark.read.parquet(f"{base}/games")
    word_counts(stored.repartition("game"), ["game"]).write.parquet(f"{base}/words")
    words = spark.read.parquet(f"{base}/words")
    vocabulary = words.select("word").distinct().count()
    groups = sorted(r.file_no for r in stored.select("file_no").where("file_no is not null").distinct().collect())

    sized = stored.select("game", "file_no", F.size("tokens").alias("n_tokens"))
    start = F.array_position(F.array(*map(F.lit, groups)).cast("array<int>"), F.col("file_no")) - 1
    now = sized.select("game", start.cast("int").alias("now"))
    for step in range(steps if groups else 0):
        path = f"{base}/step-{step}"
        _step(words, sized.join(now, "game"), groups, vocabulary).write.parquet(path)
        before, now = now, spark.read.parquet(path)
        if now.join(before.withColumnRenamed("now", "was"), "game").where("now != was").isEmpty():
            break  # no game moved, so none would move in later steps
    label = genre_by_file(genres).select(F.col("file_no").alias("group_no"), F.col("label").alias("group_label"))
    named = stored.join(now, "game").withColumn("group_no", F.get(F.array(*map(F.lit, groups)).cast("array<int>"), F.col("now")))
    return named.join(label, "group_no", "left").select("file_no", "id", "name", "group_no", "group_label")
