"""Two crawls of the same games side by side, and both merged into one table.

A catalog lists a game once in every genre it belongs to, and sometimes twice in one.  Both jobs stack the crawls and
aggregate by game, so there is one shuffle and no join between crawls, and a game with very many rows is reduced to a row per task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numbers import trim_space

PART_SEPARATOR = " / "


def _stacked(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    both = [df.select(F.lit(flag).alias("fresh"), trim_space("name").alias("name"), *columns) for flag, df in ((False, old), (True, new))]
    return both[0].unionByName(both[1]).where("name is not null")


def catalog_changes(old: DataFrame, new: DataFrame, genres: DataFrame) -> DataFrame:
    """Each game of each known genre with its raters and rating in both crawls, and a ``status``: ``new``, ``gone``, ``changed`` or ``same``.

    Of a game's rows within one genre and crawl, the one with the most raters and then the highest rating counts; nulls come last, and
    two nulls are equal.  Rows without a name are left out.
    """
    values = F.struct("n_ratings", "rating")  # a null field is below every value
    games = _stacked(old, new, ["genre_id", "n_ratings", "rating"]).groupBy("genre_id", "name").agg(
        F.max(F.when(~F.col("fresh"), values)).alias("old"), F.max(F.when(F.col("fresh"), values)).alias("new")
    )
    status = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "gone")
        .when(F.col("old.n_ratings").eqNullSafe(F.col("new.n_ratings")) & F.col("old.rating").eqNullSafe(F.col("new.rating")), "same")
        .otherwise("changed")
    )
    return games.join(genres.select("genre_id", "label"), "genre_id").select(
        "genre_id", "label", "name", status.alias("status"),
        F.col("old.n_ratings").alias("old_n_ratings"), F.col("new.n_ratings").alias("new_n_ratings"),
        F.col("old.rating").alias("old_rating"), F.col("new.rating").alias("new_rating"),
    )


def parts(listed: Column) -> Column:
    """The distinct names in a value like ``PC / Xbox``, without surrounding white space; none for null."""
    names = F.transform(F.split(F.coalesce(listed, F.lit("")), PART_SEPARATOR, -1), trim_space)
    return F.array_distinct(F.filter(names, lambda n: n != ""))


def game_master(old: DataFrame, new: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per game name over both crawls.

    ``listed_under`` holds the genres whose listings have the game, ``genres`` and ``platforms`` what its own rows name, each in
    ascending order.  ``star, rating, n_ratings`` and ``content`` come from one row: the one with the most raters, then rating,
    star and content, of the new crawl if that has the game.  Rows without a name are left out.
    """
    rows = _stacked(old, new, ["genre_id", "genres", "platforms", "star", "rating", "n_ratings", "content"]).where("name != ''")
    rows = rows.join(genres.select("genre_id", "label"), "genre_id", "left")
    every = lambda c: F.sort_array(F.array_distinct(F.flatten(F.collect_set(c))))
    merged = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("label")).alias("listed_under"),
        every(parts(F.col("genres"))).alias("genres"),
        every(parts(F.col("platforms"))).alias("platforms"),
        F.max(F.struct("fresh", "n_ratings", "rating", "star", "content")).alias("best"),
    )
    return merged.select("name", "n_rows", "listed_under", "genres", "platforms", "best.star", "best.rating", "best.n_ratings", "best.content")
