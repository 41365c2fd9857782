"""The catalog report: typed games and their per-genre statistics.

The catalog arrives as one CSV per genre file with every cell as text (``catalog_rows``).
:func:`load_catalog` types it once; every report below reads that typed table and
groups by ``file_no``, so all genres are handled by one plan instead of one job per file.

Ordering rules end with a unique key (``id`` inside a genre) and put nulls last, so the
rankings are deterministic.  Numbers are compared as numbers: ``1200`` ranks above ``99``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.numbers import DIGITS_PATTERN, parse_bigint, parse_double, trim_space
from playlens.operators.prefix import dense_index
from playlens.operators.topk import top_k
from playlens.plans.crawls import parts

GAME_COLUMNS = [
    "file_no", "id", "genre_id", "label", "name", "star", "rating",
    "platforms", "n_ratings", "genres", "content", "type",
]


def genre_by_file(genres: DataFrame) -> DataFrame:
    """One ``(file_no, genre_id, label)`` row per catalog file (the smallest genre id wins
    should a file ever be listed twice)."""
    return genres.groupBy("file_no").agg(
        F.min_by(F.struct("genre_id", "label"), F.col("genre_id")).alias("g")
    ).select("file_no", "g.genre_id", "g.label")


def load_catalog(rows: DataFrame, genres: DataFrame) -> DataFrame:
    """Typed games from raw catalog rows.

    Header lines read as data (``row_no`` not all digits) are dropped; ``id`` is the row
    number.  ``star`` and ``rating`` become doubles and ``n_ratings`` a bigint under the
    plain-number rule; text columns are kept unchanged.  ``genre_id`` and ``label`` come
    from the genre table by ``file_no`` (null when the file is unknown).
    """
    row_no = trim_space("row_no")
    typed = rows.where(row_no.rlike(DIGITS_PATTERN)).select(
        "file_no",
        row_no.try_cast("bigint").alias("id"),
        "name",
        parse_double("star").alias("star"),
        parse_double("rating").alias("rating"),
        "platforms",
        parse_bigint("n_ratings").alias("n_ratings"),
        "genres",
        "content",
        "type",
    )
    return typed.join(genre_by_file(genres), on="file_no", how="left").select(*GAME_COLUMNS)


def genre_sizes(games: DataFrame, genres: DataFrame) -> DataFrame:
    """Games per genre, with 0 for genres that have none."""
    counts = games.groupBy("file_no").agg(F.count(F.lit(1)).alias("n"))
    return (
        genres.select("file_no", "label")
        .join(counts, on="file_no", how="left")
        .select("file_no", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def _size_order() -> list[Column]:
    return [F.col("n").desc(), F.col("label").asc_nulls_last(), F.col("file_no").asc()]


def rank_genres(sizes: DataFrame) -> DataFrame:
    """All genres, largest first (ties: label, then file number), with a 1-based rank.

    The window is unpartitioned on purpose: it runs over the genre dimension, which has
    one row per genre, not over the games.
    """
    w = Window.orderBy(*_size_order())
    return sizes.select(F.row_number().over(w).cast("int").alias("rank"), "file_no", "label", "n")


def popular_game_count(games: DataFrame, genres: DataFrame, threshold: int = 100) -> DataFrame:
    """Per genre, games with strictly more than ``threshold`` raters; 0 is reported."""
    counts = games.groupBy("file_no").agg(F.count_if(F.col("n_ratings") > F.lit(threshold)).alias("n_popular"))
    return (
        genres.select("file_no", "label")
        .join(counts, on="file_no", how="left")
        .select("file_no", "label", F.coalesce("n_popular", F.lit(0)).cast("bigint").alias("n_popular"))
    )


def popular_games(games: DataFrame, threshold: int = 100) -> DataFrame:
    """Games with strictly more than ``threshold`` raters (null never qualifies)."""
    return games.where(F.col("n_ratings") > F.lit(threshold)).select("file_no", "id", "name", "n_ratings")


def platform_counts(games: DataFrame) -> DataFrame:
    """Per genre file, games per whole ``platforms`` value; null is its own group."""
    return games.groupBy("file_no", "label", "platforms").agg(F.count(F.lit(1)).alias("n")).select(
        "file_no", "label", "platforms", F.col("n").cast("bigint").alias("n")
    )


def top_platforms(counts: DataFrame, k: int = 5) -> DataFrame:
    """Per genre file, the ``k`` most frequent platforms values."""
    order = [F.col("n").desc(), F.col("platforms").asc_nulls_last()]
    return top_k(counts, ["file_no"], order, k).select(
        "file_no", "label", F.col("rank").cast("int"), "platforms", "n"
    )


def top_games_by_raters(games: DataFrame, k: int = 10) -> DataFrame:
    """Per genre file, the ``k`` games with the most raters (nulls last, then id)."""
    order = [F.col("n_ratings").desc_nulls_last(), F.col("id").asc()]
    return top_k(games, ["file_no"], order, k).select(
        "file_no", "label", F.col("rank").cast("int"), "id", "name", "n_ratings"
    )


def top_games_by_stars(games: DataFrame, k: int = 10) -> DataFrame:
    """Per genre file, the ``k`` games with the highest star score (nulls last, then id)."""
    order = [F.col("star").desc_nulls_last(), F.col("id").asc()]
    return top_k(games, ["file_no"], order, k).select(
        "file_no", "label", F.col("rank").cast("int"), "id", "name", "star"
    )


def _best_key(value: str) -> Column:
    """Orders games best-first under ``max``: non-null first, larger value, smaller id."""
    return F.struct(F.col(value).isNotNull(), F.col(value), -F.col("id"))


def catalog_report(games: DataFrame, genres: DataFrame, threshold: int = 100) -> DataFrame:
    """One row per genre: size and size rank, popular-game count, leading platform,
    most-rated and best-starred game.

    One scan of the games feeds a two-level aggregation: first by ``(file_no,
    platforms)`` - which yields the platform counts and partial maxima - then by
    ``file_no`` over that much smaller table.  Every statistic is a combinable aggregate,
    so partial aggregation runs before each shuffle and a huge genre is no hot spot.
    """
    rated, starred = _best_key("n_ratings"), _best_key("star")
    per_platform = games.groupBy("file_no", "platforms").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("n_ratings") > F.lit(threshold)).alias("n_pop"),
        F.max_by(F.struct("id", "name", "n_ratings"), rated).alias("mr"),
        F.max(rated).alias("mr_key"),
        F.max_by(F.struct("id", "name", "star"), starred).alias("ts"),
        F.max(starred).alias("ts_key"),
    )
    platform_key = F.struct(-F.col("n"), F.col("platforms").isNull(), F.col("platforms"))
    per_genre = per_platform.groupBy("file_no").agg(
        F.sum("n").alias("n_games"),
        F.sum("n_pop").alias("n_popular"),
        F.max_by("mr", "mr_key").alias("mr"),
        F.max_by("ts", "ts_key").alias("ts"),
        F.min_by(F.struct("platforms", "n"), platform_key).alias("tp"),
    )
    joined = genres.select("file_no", "label").join(per_genre, on="file_no", how="left")
    joined = joined.withColumn("n", F.coalesce("n_games", F.lit(0)).cast("bigint"))
    w = Window.orderBy(*_size_order())
    return joined.select(
        "file_no",
        "label",
        F.col("n").alias("n_games"),
        F.row_number().over(w).cast("int").alias("size_rank"),
        F.coalesce("n_popular", F.lit(0)).cast("bigint").alias("n_popular"),
        F.col("tp.platforms").alias("top_platform"),
        F.col("tp.n").cast("bigint").alias("top_platform_n"),
        F.col("mr.id").alias("most_rated_id"),
        F.col("mr.name").alias("most_rated_name"),
        F.col("mr.n_ratings").alias("most_rated_n"),
        F.col("ts.id").alias("top_star_id"),
        F.col("ts.name").alias("top_star_name"),
        F.col("ts.star").alias("top_star"),
    )


def catalog_parse_errors(games_raw: DataFrame) -> DataFrame:
    """Every present, non-blank numeric cell that does not parse, with its raw text.

    ``games_raw`` holds the raw string cells of the games (header lines already removed),
    with ``file_no`` and ``id``.
    """
    cells = games_raw.select(
        "file_no",
        "id",
        F.inline(
            F.array(
                F.struct(F.lit("star").alias("column"), F.col("star").alias("raw"), parse_double("star").isNull().alias("bad")),
                F.struct(F.lit("rating").alias("column"), F.col("rating").alias("raw"), parse_double("rating").isNull().alias("bad")),
                F.struct(F.lit("n_ratings").alias("column"), F.col("n_ratings").alias("raw"), parse_bigint("n_ratings").isNull().alias("bad")),
            )
        ),
    )
    return cells.where(F.col("raw").isNotNull() & (trim_space("raw") != F.lit("")) & F.col("bad")).select(
        "file_no", "id", "column", "raw"
    )


def raw_games(rows: DataFrame) -> DataFrame:
    """Catalog rows that are games (header lines dropped), cells still as text, with ``id``."""
    row_no = trim_space("row_no")
    return rows.where(row_no.rlike(DIGITS_PATTERN)).withColumn("id", row_no.try_cast("bigint"))


def games_in_several_genres(games: DataFrame) -> DataFrame:
    """Titles (white space trimmed, case and Unicode form kept) listed in two or more files."""
    named = games.where(F.col("name").isNotNull()).withColumn("name", trim_space("name"))
    grouped = named.groupBy("name").agg(
        F.array_sort(F.collect_set("file_no")).alias("file_nos"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return grouped.select(
        "name", F.size("file_nos").cast("int").alias("n_files"), "file_nos", F.col("n_rows").cast("bigint")
    ).where(F.col("n_files") >= 2)


def document_index(games: DataFrame) -> DataFrame:
    """A dense 0-based ``doc_id`` for every game, in ``(file_no, id)`` order."""
    return dense_index(games.select("file_no", "id"), "file_no", "id", "doc_id").select("doc_id", "file_no", "id")


def hash_split(key: Column, seed: int = 11, train_share: int = 60) -> Column:
    """``'train'`` when the first 8 hex digits of ``md5(seed:key)`` modulo 100 fall below
    ``train_share``, else ``'test'``.  Unlike ``randomSplit`` this depends on nothing but
    the key: not on partitioning, row order or the number of executors."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)
    return F.when(bucket < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def split_train_test(index: DataFrame, seed: int = 11, train_share: int = 60) -> DataFrame:
    """Assign every indexed document to ``train`` or ``test`` by a seeded hash of doc_id."""
    return index.select("doc_id", "file_no", "id", hash_split(F.col("doc_id"), seed, train_share).alias("split"))


def genre_rating_summary(games: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre (all genres, empty ones included): games, rated games, and the mean,
    smallest, largest and sample standard deviation of ``rating`` and of ``star``.

    Every statistic is a combinable aggregate, partially aggregated before the shuffle.
    """
    stats = games.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
        F.count("star").alias("n_starred"),
        F.avg("star").alias("mean_star"),
        F.min("star").alias("min_star"),
        F.max("star").alias("max_star"),
        F.stddev_samp("star").alias("sd_star"),
    )
    joined = genres.select("file_no", "label").join(stats, on="file_no", how="left")
    counts = ["n_games", "n_rated", "n_starred"]
    return joined.select(
        "file_no",
        "label",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "mean_rating", "min_rating", "max_rating", "sd_rating",
        "mean_star", "min_star", "max_star", "sd_star",
    )


def genre_rating_quantiles(games: DataFrame, genres: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre, approximate quartiles (0.25, 0.5, 0.75) of ``rating`` and of ``star``.

    ``percentile_approx`` keeps a bounded sketch per genre and merges sketches across
    tasks, so a genre with a third of all games costs no more memory than a small one;
    each returned value is an observed value whose rank is within ``n / accuracy`` of the
    exact quantile's rank.  Genres without values get nulls.
    """
    probs = [0.25, 0.5, 0.75]
    stats = games.groupBy("file_no").agg(
        F.percentile_approx("rating", probs, accuracy).alias("rating_q"),
        F.percentile_approx("star", probs, accuracy).alias("star_q"),
    )
    joined = genres.select("file_no", "label").join(stats, on="file_no", how="left")
    return joined.select(
        "file_no",
        "label",
        *[F.element_at(f"{c}_q", i + 1).alias(f"{c}_{name}") for c in ("rating", "star") for i, name in enumerate(("q1", "median", "q3"))],
    )


def platform_top_games(games: DataFrame, k: int = 10) -> DataFrame:
    """Per single platform, the ``k`` games with the most raters.  A game counts under every platform it lists, once however
    often the catalog repeats it, with the most raters that any of its rows has."""
    each = games.select(F.explode(parts(F.col("platforms"))).alias("platform"), trim_space("name").alias("name"), "n_ratings")
    once = each.groupBy("platform", "name").agg(F.max("n_ratings").alias("n_ratings"))
    ranked = top_k(once, ["platform"], [F.desc_nulls_last("n_ratings"), F.asc("name")], k)
    return ranked.select("platform", F.col("rank").cast("int"), "name", "n_ratings")
