"""Incremental ingestion: streams and batch merges end equal to one-shot jobs, also when
fetches arrive late and a query is stopped and restarted."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from playlens.plans import corpus as corpus_plan
from playlens.plans import ingest as ingest_plan
from playlens.session import scratch_path
from playlens.sources.tables import LISTING_PAGES, USER_REVIEWS
from playlens.streaming import pages as page_stream
from playlens.streaming import reviews as review_stream
from tests.conftest import rows_of


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, 12, minute)


def _page(*titles, total=9):
    return json.dumps({"total": total, "games": [{"title": t, "n_ratings": i} for i, t in enumerate(titles)]})


# Invented fetches in three arrival waves.  Wave 2 brings an older retry of page (1, 1) that
# must not win, a newer page (1, 2) with more games (renumbering page 3), and a broken body.
# Wave 3 empties genre 5's only page.
WAVES = [
    [
        (1, 1, _t(10), _page("a", "b")),
        (1, 2, _t(11), _page("c")),
        (1, 3, _t(12), _page("d", "e")),
        (5, 1, _t(13), _page("x")),
    ],
    [
        (1, 1, _t(1), _page("old")),
        (1, 2, _t(20), _page("c", "c2", "c3")),
        (2, 1, _t(21), '{"total": 3, "games": [{"title": "cut'),
        (2, 1, _t(22), _page("y")),
    ],
    [
        (5, 1, _t(30), _page()),
        (1, 2, _t(30), _page("c", "c2", "c3")),
    ],
]
GENRES = [(1, 3, "Action"), (2, 1, "Strategy"), (5, 4, "Racing")]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_page_stream_restarts_and_matches_one_shot_ingestion(spark):
    genres = spark.createDataFrame(GENRES, "genre_id int, file_no int, label string")
    base = scratch_path(spark, "page-stream-test")
    for i, wave in enumerate(WAVES):
        _land(spark, wave, LISTING_PAGES, f"{base}/landing/wave{i}")
        query = page_stream.start_page_stream(
            spark, f"{base}/landing/*", genres, f"{base}/store", f"{base}/checkpoint", max_files_per_trigger=1
        )
        query.awaitTermination()
    everything = spark.createDataFrame([r for w in WAVES for r in w], LISTING_PAGES)
    expected = ingest_plan.ingest_games(ingest_plan.choose_pages(ingest_plan.parse_fetches(everything)), genres)
    got = page_stream.read_catalog(spark, f"{base}/store")
    assert rows_of(got) == rows_of(expected)
    assert {r.name for r in got.where("genre_id = 1").collect()} == {"a", "b", "c", "c2", "c3", "d", "e"}
    assert got.where("genre_id = 5").count() == 0
    block = f"{base}/store/games/genre_id=1/block=0".removeprefix("file:")
    assert len([f for f in os.listdir(block) if f.endswith(".parquet")]) == 1
    assert [r.reason for r in page_stream.read_quarantine(spark, f"{base}/store").collect()] == ["not_json"]


def test_page_stream_may_begin_without_a_usable_page(spark):
    genres = spark.createDataFrame(GENRES, "genre_id int, file_no int, label string")
    store = scratch_path(spark, "page-late-test")
    page_stream.merge_fetch_batch(spark.createDataFrame([], LISTING_PAGES), genres, store, 0)
    assert page_stream.read_catalog(spark, store).count() == page_stream.read_quarantine(spark, store).count() == 0
    # Invented fetches: an error page instead of a listing, then the listing.
    page_stream.merge_fetch_batch(spark.createDataFrame([(1, 1, _t(1), "<html>")], LISTING_PAGES), genres, store, 1)
    assert page_stream.read_catalog(spark, store).count() == 0
    page_stream.merge_fetch_batch(spark.createDataFrame([(1, 1, _t(2), _page("a", "b"))], LISTING_PAGES), genres, store, 2)
    assert [(r.id, r.name) for r in page_stream.read_catalog(spark, store).orderBy("id").collect()] == [(0, "a"), (1, "b")]
    assert [(r.reason, r.batch) for r in page_stream.read_quarantine(spark, store).collect()] == [("not_json", 1)]


def test_batch_merge_replayed_twice_changes_nothing(spark):
    genres = spark.createDataFrame(GENRES, "genre_id int, file_no int, label string")
    store = scratch_path(spark, "page-merge-test")
    for i, wave in enumerate(WAVES):
        batch = spark.createDataFrame(wave, LISTING_PAGES)
        page_stream.merge_fetch_batch(batch, genres, store, i)
        if i == 1:
            page_stream.merge_fetch_batch(batch, genres, store, i)
    everything = spark.createDataFrame([r for w in WAVES for r in w], LISTING_PAGES)
    expected = ingest_plan.ingest_games(ingest_plan.choose_pages(ingest_plan.parse_fetches(everything)), genres)
    assert rows_of(page_stream.read_catalog(spark, store)) == rows_of(expected)


def _review(cid, content, rating="5", when="2020-01-02 03:04:05"):
    return ("name", "u1", "30", "m", "place", content, cid, rating, when)


# Invented reviews: an exact repeat arriving two waves later, a repeat with a changed
# rating, null content and a row posted months before its neighbours.
REVIEWS = [
    [_review("1", "好游戏 good game"), _review("2", "太难了"), _review("3", None)],
    [_review("4", "good good", when="2019/3/4 5:06"), _review("2", "太难了", rating="1")],
    [_review("1", "好游戏 good game"), _review("5", "游戏", when="1577934245000"), _review("4", "good good", when="2019/3/4 5:06")],
]


@pytest.fixture(scope="module")
def landing(spark):
    base = scratch_path(spark, "review-stream-test")
    return base


def test_review_word_count_counts_a_late_repeat_once(spark, landing):
    lexicon = spark.createDataFrame([("游戏",), ("好",)], "word string")
    pattern = corpus_plan.lexicon_pattern(lexicon)
    store, checkpoint = f"{landing}/counts", f"{landing}/count-checkpoint"
    for i in range(len(REVIEWS)):
        _land(spark, REVIEWS[i], USER_REVIEWS, f"{landing}/count-landing/wave{i}")
        query = review_stream.start_review_word_count(
            spark, f"{landing}/count-landing/*", pattern, store, checkpoint, max_files_per_trigger=1
        )
        query.awaitTermination()
    everything = spark.createDataFrame([r for w in REVIEWS for r in w], USER_REVIEWS)
    expected = corpus_plan.user_review_word_count(everything, pattern)
    got = review_stream.read_word_counts(spark, store)
    assert rows_of(got) == rows_of(expected)
    assert {r.word: r.n for r in got.collect()}["good"] == 3
