"""Listing-page ingestion: raw HTTP fetches of paged game listings to a typed catalog.

Each fetch body is parsed once into a Variant (``try_parse_json``).  A fetch is valid when
its body is a JSON object whose ``games`` is an array, or missing, or null (an empty
page).  For every ``(genre_id, page_no)`` the valid fetch with the latest ``fetched_at``
(then the greatest body) is chosen with a ``max_by`` aggregate - partially aggregated, so
retries of a page collapse before the shuffle.  Games are numbered within their genre by
page and position: a page's first id is the number of games on the genre's earlier
pages, a running total computed with bounded window partitions
(:func:`playlens.operators.prefix.exclusive_prefix_sum`).

Fields that arrive as numbers or numeric strings become numbers under the plain-number
rule; text fields are kept as they are; missing fields and reviews become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numbers import parse_bigint, parse_double
from playlens.operators.prefix import exclusive_prefix_sum

INGESTED_COLUMNS = [
    "genre_id", "type", "page_no", "pos", "id", "name", "star", "rating",
    "platforms", "n_ratings", "genres", "content",
]

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


# Declared layout of a listing page and of one listed game.  Leaves are variants because
# the site types them differently from game to game (a count may be a number or a string);
# each is typed by an explicit rule when the games are read.
PAGE_SCHEMA = "struct<total: variant, more: variant, games: variant>"
GAME_SCHEMA = (
    "struct<title: variant, star: variant, rating: variant, platforms: variant, "
    "n_ratings: variant, genres: variant, review: struct<content: variant>>"
)


def parse_fetches(pages: DataFrame) -> DataFrame:
    """Adds the parse of each fetch: ``valid``, ``reason`` (for invalid ones), the games
    as ``array<variant>`` and the announced ``total``.

    The body is parsed once (``try_parse_json``) and read with the declared page layout;
    a body that is JSON but not an object has no page.  The parser ignores what follows the
    first JSON value, so the body is parsed as the first of exactly two list elements.
    Of a key that an object repeats, the last value counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]"))), "$", "array<variant>")
    parsed = pages.withColumn("__l", listed).withColumn("__v", F.when(F.size("__l") == 2, F.col("__l")[0]))
    v = F.col("__v")
    page = F.try_variant_get(v, "$", PAGE_SCHEMA)
    games_field = page["games"]
    games = F.try_variant_get(games_field, "$", "array<variant>")
    games_ok = games_field.isNull() | F.is_variant_null(games_field) | games.isNotNull()
    valid = v.isNotNull() & page.isNotNull() & games_ok
    total_field = page["total"]
    total = F.when(
        F.schema_of_variant(total_field).rlike(_NUMERIC_TYPES), F.try_variant_get(total_field, "$", "bigint")
    )
    return parsed.select(
        *pages.columns,
        valid.alias("valid"),
        F.when(v.isNull(), F.lit("not_json")).when(~valid, F.lit("not_listing")).alias("reason"),
        F.when(valid, F.coalesce(games, F.array().cast("array<variant>"))).alias("games"),
        F.when(valid, total).alias("total"),
    )


def choose_pages(parsed: DataFrame) -> DataFrame:
    """One row per ``(genre_id, page_no)`` with a valid fetch: that page's latest valid
    fetch (ties: greatest body), with ``games``, ``n_games`` and ``total``."""
    latest = F.struct("fetched_at", "body")
    chosen = parsed.where("valid").groupBy("genre_id", "page_no").agg(
        F.max_by(F.struct("games", "total"), latest).alias("c"),
        F.max(latest).alias("k"),
    )
    return chosen.select(
        "genre_id", "page_no", F.col("k.fetched_at").alias("fetched_at"), F.col("c.games").alias("games"),
        F.size("c.games").cast("bigint").alias("n_games"), F.col("c.total").alias("total"),
    )


def latest_valid_bodies(parsed: DataFrame) -> DataFrame:
    """``(genre_id, page_no, fetched_at, body)``: each page's latest valid fetch (ties:
    greatest body), the raw form kept when fetches are merged batch by batch."""
    latest = F.struct("fetched_at", "body")
    chosen = parsed.where("valid").groupBy("genre_id", "page_no").agg(F.max(latest).alias("k"))
    return chosen.select("genre_id", "page_no", "k.fetched_at", "k.body")


def _string_field(field: Column) -> Column:
    """A string leaf as it is; any other JSON type is null."""
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.try_variant_get(field, "$", "string"))


def _text_field(field: Column) -> Column:
    """A leaf as text: strings as they are, numbers and booleans in their JSON form."""
    return F.try_variant_get(field, "$", "string")


def _double_field(field: Column) -> Column:
    """A JSON number in any notation, or a string that holds a plain number."""
    number = F.schema_of_variant(field).rlike(_NUMERIC_TYPES)
    return F.when(number, F.try_variant_get(field, "$", "double")).otherwise(parse_double(_text_field(field)))


def _count_field(field: Column) -> Column:
    """Like :func:`_double_field`, for whole numbers."""
    number = F.when(F.schema_of_variant(field).rlike(_NUMERIC_TYPES), F.try_variant_get(field, "$", "double"))
    whole = F.when(number == F.floor(number), F.try_variant_get(field, "$", "bigint"))
    return F.when(number.isNotNull(), whole).otherwise(parse_bigint(_text_field(field)))


def page_offsets(sizes: DataFrame) -> DataFrame:
    """``(genre_id, page_no, first_id)``: a page's first game id is the number of games on
    the genre's earlier pages (``sizes`` holds ``genre_id, page_no, n_games``)."""
    slim = sizes.select("genre_id", "page_no", "n_games")
    return exclusive_prefix_sum(slim, ["genre_id"], "page_no", "n_games", "first_id").select(
        "genre_id", "page_no", "first_id"
    )


def page_games(chosen: DataFrame, genres: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One typed row per listed game of the chosen pages.  With ``offsets`` the games are
    numbered within their genre (``id``); without, ``id`` is left null."""
    if offsets is not None:
        staged = chosen.join(offsets, on=["genre_id", "page_no"], how="inner")
    else:
        staged = chosen.withColumn("first_id", F.lit(None).cast("bigint"))
    games = staged.select("genre_id", "page_no", "first_id", F.posexplode("games").alias("pos", "g"))
    g = F.try_variant_get("g", "$", GAME_SCHEMA)
    typed = games.select(
        "genre_id",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        (F.col("first_id") + F.col("pos")).cast("bigint").alias("id"),
        _text_field(g["title"]).alias("name"),
        _double_field(g["star"]).alias("star"),
        _double_field(g["rating"]).alias("rating"),
        _string_field(g["platforms"]).alias("platforms"),
        _count_field(g["n_ratings"]).alias("n_ratings"),
        _string_field(g["genres"]).alias("genres"),
        _text_field(g["review"]["content"]).alias("content"),
    )
    labels = genres.select("genre_id", F.col("label").alias("type"))
    return typed.join(labels, on="genre_id", how="left").select(*INGESTED_COLUMNS)


def ingest_games(chosen: DataFrame, genres: DataFrame) -> DataFrame:
    """One typed row per listed game of the chosen pages, numbered within its genre."""
    return page_games(chosen, genres, page_offsets(chosen))


def quarantine_bad_pages(parsed: DataFrame) -> DataFrame:
    """Every invalid fetch with its reason and whether another fetch of the same page
    was valid (``recovered``)."""
    pages_ok = parsed.groupBy("genre_id", "page_no").agg(F.max(F.col("valid").cast("int")).alias("ok"))
    bad = parsed.where(~F.col("valid"))
    return bad.join(pages_ok, on=["genre_id", "page_no"], how="inner").select(
        "genre_id", "page_no", "fetched_at", "body", "reason", (F.col("ok") == 1).alias("recovered")
    )


def _genre_totals(chosen: DataFrame) -> DataFrame:
    return chosen.groupBy("genre_id").agg(F.min_by("total", "page_no").alias("total"))


def ingest_coverage(chosen: DataFrame) -> DataFrame:
    """Per chosen page: games on it, games received up to it, the genre's announced
    total (from its first chosen page) and the running share as a percentage."""
    slim = chosen.select("genre_id", "page_no", "n_games")
    running = exclusive_prefix_sum(slim, ["genre_id"], "page_no", "n_games", "before")
    received = F.col("before") + F.col("n_games")
    pct = F.when(F.col("total") != 0, F.round(F.lit(100.0) * F.col("received") / F.col("total"), 2))
    return (
        running.withColumn("received", received.cast("bigint"))
        .join(_genre_totals(chosen), on="genre_id", how="left")
        .select("genre_id", "page_no", "n_games", "received", "total", pct.alias("pct"))
    )


def crawl_shortfall(parsed: DataFrame, chosen: DataFrame, genres: DataFrame) -> DataFrame:
    """Per requested genre: announced total, games received, pages with a valid fetch,
    the largest page number seen, and the missing and empty page numbers."""
    seen = parsed.groupBy("genre_id").agg(F.max("page_no").alias("max_page"))
    per_genre = chosen.groupBy("genre_id").agg(
        F.sum("n_games").alias("received"),
        F.count(F.lit(1)).alias("n_pages"),
        F.sort_array(F.collect_list(F.when(F.col("n_games") == 0, F.col("page_no")))).alias("empty_pages"),
    )
    expected = seen.select("genre_id", F.explode(F.sequence(F.lit(1), F.col("max_page"))).alias("page_no"))
    missing = (
        expected.join(chosen.select("genre_id", "page_no"), on=["genre_id", "page_no"], how="left_anti")
        .groupBy("genre_id")
        .agg(F.sort_array(F.collect_list("page_no")).alias("missing_pages"))
    )
    empty = F.array().cast("array<int>")
    return (
        seen.join(per_genre, on="genre_id", how="left")
        .join(_genre_totals(chosen), on="genre_id", how="left")
        .join(missing, on="genre_id", how="left")
        .join(genres.select("genre_id", "label"), on="genre_id", how="left")
        .select(
            "genre_id",
            "label",
            "total",
            F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
            F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
            F.col("max_page").cast("int"),
            F.coalesce("missing_pages", empty).alias("missing_pages"),
            F.coalesce("empty_pages", empty).alias("empty_pages"),
        )
    )


def report_games(ingested: DataFrame, genres: DataFrame) -> DataFrame:
    """Ingested games of known genres in the catalog-report layout (``file_no`` from the
    genre table, ``id`` as the tie-breaking key)."""
    return ingested.join(genres.select("genre_id", "file_no", "label"), on="genre_id", how="inner")


def category_slug(label: Column, prefix: str) -> Column:
    """Folder name for a genre: ``prefix`` followed by the label without ``/``."""
    return F.concat(F.lit(prefix), F.translate(label, "/", ""))


def append_catalog_batches(csv_games: DataFrame, ingested: DataFrame) -> DataFrame:
    """The older CSV catalog followed by the ingested games, duplicates kept."""
    cols = ["source", "genre_id", "type", "name", "star", "rating", "platforms", "n_ratings", "genres", "content"]
    old = csv_games.select(F.lit("csv").alias("source"), *cols[1:])
    new = ingested.select(F.lit("pages").alias("source"), *cols[1:])
    return old.unionByName(new)
