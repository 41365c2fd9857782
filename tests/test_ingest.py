"""Listing-page ingestion: invented fetches with retries and broken bodies, plus
comparison with reference SQL on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from playlens.jobs import ingest as jobs
from playlens.plans import ingest as plan
from playlens.plans import ingest_sql as sql
from playlens.session import scratch_path
from playlens.sources.csv_io import CSV_OPTIONS
from tests.conftest import rows_of, sql_rows

GENRES = [(1, 3, "Action"), (19, 7, "Music/Rhythm")]


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, 12, minute)


def _game(title, **fields):
    return {"title": title, **fields}


@pytest.fixture(scope="module")
def fetches(spark):
    # Invented fetches: a retried page, a truncated body, an HTML error page, an empty page,
    # an unknown genre id, numbers typed as strings and text with quotes and newlines.
    page1_old = {"total": 5, "more": 2, "games": [_game("Old", star="10")]}
    page1_new = {
        "total": 5,
        "more": 2,
        "games": [
            _game("Alpha", star="45", rating=9.1, platforms="PC / PS4", n_ratings=1200, genres="Action",
                  review={"content": 'says "hi",\nthen leaves'}),
            _game("Beta", star=" 30 ", rating="", platforms=7, n_ratings="1,200", review=None),
        ],
    }
    page2 = {"total": 99, "games": [_game("Gamma", star="N/A", n_ratings="42", review={})]}
    rows = [
        (1, 1, _t(0), json.dumps(page1_old)),
        (1, 1, _t(5), json.dumps(page1_new)),
        (1, 1, _t(9), json.dumps(page1_new)[:40]),
        (1, 2, _t(1), "<html>502 Bad Gateway</html>"),
        (1, 2, _t(2), json.dumps(page2)),
        (1, 3, _t(3), json.dumps({"total": 5, "games": []})),
        (1, 4, _t(4), json.dumps({"total": 5, "games": 7})),
        (19, 1, _t(6), json.dumps({"games": [_game("Solo")]})),
        (77, 1, _t(7), json.dumps({"total": 1, "games": [_game("Lost", n_ratings=3)]})),
    ]
    pages = spark.createDataFrame(rows, "genre_id int, page_no int, fetched_at timestamp_ntz, body string")
    genres = spark.createDataFrame(GENRES, "genre_id int, file_no int, label string")
    return pages, genres


def test_latest_valid_fetch_wins_and_ids_run_over_pages(fetches):
    pages, genres = fetches
    games = plan.ingest_games(plan.choose_pages(plan.parse_fetches(pages)), genres)
    got = {(r.genre_id, r.page_no, r.pos): r for r in games.collect()}
    assert sorted(got) == [(1, 1, 0), (1, 1, 1), (1, 2, 0), (19, 1, 0), (77, 1, 0)]
    alpha, beta, gamma = got[(1, 1, 0)], got[(1, 1, 1)], got[(1, 2, 0)]
    assert [alpha.id, beta.id, gamma.id] == [0, 1, 2]
    assert alpha.content == 'says "hi",\nthen leaves' and alpha.n_ratings == 1200 and alpha.rating == 9.1
    assert beta.star == 30.0 and beta.rating is None and beta.n_ratings is None
    assert beta.platforms is None and beta.content is None
    assert gamma.star is None and gamma.n_ratings == 42 and gamma.content is None
    assert got[(77, 1, 0)].type is None and got[(19, 1, 0)].type == "Music/Rhythm"


def test_quarantine_reports_reason_and_recovery(fetches):
    pages, _ = fetches
    bad = {(r.genre_id, r.page_no, r.reason, r.recovered) for r in plan.quarantine_bad_pages(plan.parse_fetches(pages)).collect()}
    assert bad == {(1, 1, "not_json", True), (1, 2, "not_json", True), (1, 4, "not_listing", False)}


def test_coverage_and_shortfall(fetches):
    pages, genres = fetches
    parsed = plan.parse_fetches(pages)
    chosen = plan.choose_pages(parsed)
    cov = {(r.genre_id, r.page_no): (r.n_games, r.received, r.total, r.pct) for r in plan.ingest_coverage(chosen).collect()}
    assert cov[(1, 1)] == (2, 2, 5, 40.0) and cov[(1, 2)] == (1, 3, 5, 60.0) and cov[(1, 3)] == (0, 3, 5, 60.0)
    assert cov[(19, 1)] == (1, 1, None, None)
    short = {r.genre_id: r for r in plan.crawl_shortfall(parsed, chosen, genres).collect()}
    assert short[1].missing_pages == [4] and short[1].empty_pages == [3] and short[1].max_page == 4
    assert short[1].received == 3 and short[1].n_pages == 3 and short[77].label is None


def test_written_catalog_survives_a_csv_round_trip(spark, fetches):
    pages, genres = fetches
    games = plan.ingest_games(plan.choose_pages(plan.parse_fetches(pages)), genres)
    folder = scratch_path(spark, "ingest-test")
    jobs.write_ingested(games, folder)
    local = folder.removeprefix("file:")
    folders = sorted(f for f in os.listdir(f"{local}/csv") if f.startswith("category="))
    assert folders == ["category=Action", "category=MusicRhythm", "category=__HIVE_DEFAULT_PARTITION__"]
    back = (
        spark.read.options(**CSV_OPTIONS).option("header", "true").option("multiLine", "true")
        .schema("genre_id int, type string, page_no int, pos int, id bigint, name string, star double, "
                "rating double, platforms string, n_ratings bigint, genres string, content string, category string")
        .csv(f"{folder}/csv")
    )
    contents = {r.name: r.content for r in back.collect()}
    assert contents["Alpha"] == 'says "hi",\nthen leaves'


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    ["ingest_listing_pages", "quarantine_bad_pages", "ingest_coverage", "crawl_shortfall", "pages_to_report",
     "append_catalog_batches"],
)
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    assert rows_of(getattr(jobs, name)(spark, tables)) == sql_rows(tables, getattr(sql, f"{name.upper()}_SQL"))


def test_ingestion_writes_its_quarantine(spark, fetches, monkeypatch):
    pages, genres = fetches
    monkeypatch.setattr(jobs, "read_table", lambda spark, tables, name: {"listing_pages": pages, "genre_labels": genres}[name])
    folder = scratch_path(spark, "ingest-quarantine")
    assert jobs.ingest_listing_pages(spark, "", folder).count() > 0
    bad = jobs.quarantine_bad_pages(spark, "").collect()
    assert bad and sorted(map(str, spark.read.parquet(f"{folder}/quarantine").collect())) == sorted(map(str, bad))


def test_last_of_repeated_keys_counts(spark):
    body = '{"total": 1, "total": 2, "games": [{"title": "a", "title": "b"}]}'
    pages = spark.createDataFrame([(1, 1, _t(0), body)], "genre_id int, page_no int, fetched_at timestamp_ntz, body string")
    parsed = plan.parse_fetches(pages)
    genres = spark.createDataFrame([(1, 1, "G")], "genre_id int, file_no int, label string")
    assert [tuple(r) for r in parsed.select("valid", "total").collect()] == [(True, 2)]
    assert [r.name for r in plan.ingest_games(plan.choose_pages(parsed), genres).collect()] == ["b"]
