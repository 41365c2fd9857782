"""Catalog report jobs: small invented cases plus comparison with reference SQL."""

from __future__ import annotations

import os

import pytest

from playlens.jobs import catalog as jobs
from playlens.plans import catalog as plan
from playlens.plans import catalog_sql as sql
from tests.conftest import rows_of, sql_rows

GENRES = [(1, 3, "Action"), (2, 1, "Strategy"), (7, 2, "Music/Rhythm")]


def _rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "file_no int, row_no string, name string, star string, rating string, platforms string, "
        "n_ratings string, genres string, content string, type string",
    )


@pytest.fixture(scope="module")
def small(spark):
    # Invented rows: a header line read as data, padded and non-numeric values, ties and nulls.
    rows = [
        (3, "", "name", "star", "rating", "platforms", "n_ratings", "genres", "content", "type"),
        (3, "0", "Alpha", "45", "9.1", "PC / PS4", "1200", "action", 'fun, "really" fun', "Action"),
        (3, "1", "Beta", "5", "1.0", "PC", "99", "action", "line one\nline two", "Action"),
        (3, "2", "Gamma", "45", "8.8", "PC", " 100 ", "action", None, "Action"),
        (3, "3", "Delta", "40", None, None, "101", "action", "ok", "Action"),
        (3, "4", "Eps", "N/A", "", "PC", "1,200", "action", "", "Action"),
        (3, "5", "Zeta", None, "7", "PC", "100.5", "action", "x", "Action"),
        (1, "", "name", "star", "rating", "platforms", "n_ratings", "genres", "content", "type"),
        (1, "0", " Alpha ", "30", "6.0", "Web", "5", "strategy", "y", "Strategy"),
    ]
    genres = spark.createDataFrame(GENRES, "genre_id int, file_no int, label string")
    return plan.load_catalog(_rows(spark, rows), genres), genres, _rows(spark, rows)


def test_load_drops_headers_and_parses_numbers(small):
    games, _, _ = small
    got = {(r.file_no, r.id): r for r in games.collect()}
    assert len(got) == 7
    assert got[(3, 0)].n_ratings == 1200 and got[(3, 2)].n_ratings == 100
    assert got[(3, 4)].star is None and got[(3, 4)].n_ratings is None and got[(3, 4)].rating is None
    assert got[(3, 5)].n_ratings is None and got[(3, 5)].rating == 7.0
    assert got[(3, 1)].content == "line one\nline two"
    assert got[(1, 0)].label == "Strategy" and got[(1, 0)].genre_id == 2


def test_rankings_compare_numbers_and_break_ties_on_id(small):
    games, _, _ = small
    by_raters = [r.name for r in plan.top_games_by_raters(games).where("file_no = 3").orderBy("rank").collect()]
    assert by_raters == ["Alpha", "Delta", "Gamma", "Beta", "Eps", "Zeta"]
    by_stars = [r.name for r in plan.top_games_by_stars(games).where("file_no = 3").orderBy("rank").collect()]
    assert by_stars == ["Alpha", "Gamma", "Delta", "Beta", "Eps", "Zeta"]


def test_popular_counts_and_sizes_keep_empty_genres(small):
    games, genres, _ = small
    pop = {r.file_no: r.n_popular for r in plan.popular_game_count(games, genres).collect()}
    assert pop == {3: 2, 1: 0, 2: 0}
    sizes = {r.file_no: r.n for r in plan.genre_sizes(games, genres).collect()}
    assert sizes == {3: 6, 1: 1, 2: 0}
    ranks = [(r.rank, r.file_no) for r in plan.rank_genres(plan.genre_sizes(games, genres)).orderBy("rank").collect()]
    assert ranks == [(1, 3), (2, 1), (3, 2)]


def test_platform_counts_group_whole_values_and_null(small):
    games, _, _ = small
    counts = {(r.file_no, r.platforms): r.n for r in plan.platform_counts(games).collect()}
    assert counts[(3, "PC")] == 4 and counts[(3, "PC / PS4")] == 1 and counts[(3, None)] == 1


def test_report_agrees_with_the_separate_results(small):
    games, genres, _ = small
    rep = {r.file_no: r for r in plan.catalog_report(games, genres).collect()}
    assert rep[3].n_games == 6 and rep[3].n_popular == 2 and rep[3].size_rank == 1
    assert rep[3].top_platform == "PC" and rep[3].top_platform_n == 4
    assert rep[3].most_rated_name == "Alpha" and rep[3].top_star_id == 0
    assert rep[2].n_games == 0 and rep[2].top_platform is None and rep[2].most_rated_id is None


def test_parse_errors_list_bad_cells(small):
    _, _, raw = small
    got = sorted((r.id, r.column, r.raw) for r in plan.catalog_parse_errors(plan.raw_games(raw)).where("file_no = 3").collect())
    assert got == [(4, "n_ratings", "1,200"), (4, "star", "N/A"), (5, "n_ratings", "100.5")]


def test_games_in_several_genres_trims_names(small):
    games, _, _ = small
    got = plan.games_in_several_genres(games).collect()
    assert [(r.name, r.n_files, list(r.file_nos), r.n_rows) for r in got] == [("Alpha", 2, [1, 3], 2)]


def test_document_index_is_dense_across_blocks(spark):
    df = spark.createDataFrame([(f, i) for f in (2, 1, 5) for i in range(0, 37, 3)], "file_no int, id bigint")
    from playlens.operators.prefix import dense_index

    got = dense_index(df, "file_no", "id", "doc_id", partitions=7).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(got)))
    assert [(r.file_no, r.id) for r in got] == sorted((r.file_no, r.id) for r in got)


CASES = [
    ("genre_rating_summary", jobs.genre_rating_summary, sql.GENRE_RATING_SUMMARY_SQL),
    ("load_catalog_csv", jobs.load_catalog_csv, sql.LOAD_CATALOG_SQL),
    ("genre_sizes", jobs.genre_sizes, sql.GENRE_SIZES_SQL),
    ("rank_genres", jobs.rank_genres, sql.RANK_GENRES_SQL),
    ("popular_game_count", jobs.popular_game_count, sql.POPULAR_GAME_COUNT_SQL),
    ("popular_games", jobs.popular_games, sql.POPULAR_GAMES_SQL),
    ("platform_counts", jobs.platform_counts, sql.PLATFORM_COUNTS_SQL),
    ("top_platforms", jobs.top_platforms, sql.TOP_PLATFORMS_SQL),
    ("top_games_by_raters", jobs.top_games_by_raters, sql.TOP_GAMES_BY_RATERS_SQL),
    ("top_games_by_stars", jobs.top_games_by_stars, sql.TOP_GAMES_BY_STARS_SQL),
    ("catalog_report", jobs.catalog_report, sql.CATALOG_REPORT_SQL),
    ("catalog_parse_errors", jobs.catalog_parse_errors, sql.CATALOG_PARSE_ERRORS_SQL),
    ("games_in_several_genres", jobs.games_in_several_genres, sql.GAMES_IN_SEVERAL_GENRES_SQL),
    ("document_index", jobs.document_index, sql.DOCUMENT_INDEX_SQL),
    ("split_train_test", jobs.split_train_test, sql.SPLIT_TRAIN_TEST_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, query, scale):
    folder = f"{data_root}/{scale}"
    assert rows_of(job(spark, folder)) == sql_rows(folder, query)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_quantiles_are_observed_values_of_the_right_rank(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    games = jobs.load_catalog_csv(spark, tables).collect()
    got = {r.file_no: r for r in jobs.genre_rating_quantiles(spark, tables).collect()}
    for column in ("rating", "star"):
        for file_no, row in got.items():
            values = sorted(getattr(g, column) for g in games if g.file_no == file_no and getattr(g, column) is not None)
            for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                v = getattr(row, f"{column}_{name}")
                if not values:
                    assert v is None
                    continue
                assert v in values
                below = sum(x < v for x in values)
                at_most = sum(x <= v for x in values)
                target = q * len(values)
                slack = len(values) / 10_000 + 1
                assert below - slack <= target <= at_most + slack
