"""Crawl comparison, merged games, mentions and keywords against plain Python versions."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from playlens.jobs import catalog as jobs
from playlens.jobs import ingest, text
from playlens.plans import corpus, crawls
from playlens.sources.tables import read_table
from tests.conftest import rows_of

GAME = "genre_id int, name string, star double, rating double, platforms string, n_ratings bigint, genres string, content string"


def trim(s):
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+$", "", s)


def low(x):
    """Orders like a value whose null comes first."""
    return (x is not None, x if x is not None else 0)


def _changes(old, new, labels):
    best = defaultdict(dict)
    for crawl, rows in (("old", old), ("new", new)):
        for r in rows:
            if r.name is not None and r.genre_id in labels:
                found = best[r.genre_id, trim(r.name)]
                found[crawl] = max(found.get(crawl, (None, None)), (r.n_ratings, r.rating), key=lambda v: (low(v[0]), low(v[1])))
    out = set()
    for (genre, name), found in best.items():
        a, b = found.get("old"), found.get("new")
        status = "new" if a is None else "gone" if b is None else "same" if a == b else "changed"
        a, b = a or (None, None), b or (None, None)
        out.add((genre, labels[genre], name, status, a[0], b[0], a[1], b[1]))
    return out


def _names(value):
    return {trim(p) for p in (value or "").split(" / ")} - {""}


def _master(old, new, labels):
    rows = defaultdict(list)
    for fresh, crawl in enumerate((old, new)):
        for r in crawl:
            if r.name is not None and trim(r.name):
                rows[trim(r.name)].append((fresh, r))
    out = []
    for name, found in rows.items():
        _, b = max(found, key=lambda f: (f[0], low(f[1].n_ratings), low(f[1].rating), low(f[1].star), (f[1].content is not None, (f[1].content or "").encode())))
        every = lambda of: tuple(sorted(set().union(*(of(r) for _, r in found))))
        listed = every(lambda r: {labels[r.genre_id]} if r.genre_id in labels else set())
        out.append((name, len(found), listed, every(lambda r: _names(r.genres)), every(lambda r: _names(r.platforms)), b.star, b.rating, b.n_ratings, b.content))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crawls_side_by_side_and_merged(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    labels = {r.genre_id: r.label for r in read_table(spark, tables, "genre_labels").collect()}
    old, new = jobs.load_catalog_csv(spark, tables).collect(), ingest.ingested(spark, tables).collect()
    assert {tuple(r) for r in jobs.catalog_changes(spark, tables).collect()} == _changes(old, new, labels)
    assert rows_of(jobs.game_master(spark, tables)) == [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in _master(old, new, labels)]


def test_all_statuses_and_equal_nulls(spark):
    # Invented games.
    game = lambda genre, name, n, rating: (genre, name, None, rating, None, n, None, None)
    old = spark.createDataFrame([game(1, " a", 5, 1.0), game(1, "a ", None, 9.0), game(1, "b", None, None), game(1, "c", 1, 2.0), game(9, "x", 1, 1.0)], GAME)
    new = spark.createDataFrame([game(1, "a", 5, None), game(1, "b", None, None), game(1, "A", 1, 1.0), game(1, None, 1, 1.0)], GAME)
    genres = spark.createDataFrame([(1, 1, "G")], "genre_id int, file_no int, label string")
    got = {r.name: (r.status, r.old_n_ratings, r.old_rating, r.new_rating) for r in crawls.catalog_changes(old, new, genres).collect()}
    assert got == {"a": ("changed", 5, 1.0, None), "b": ("same", None, None, None), "c": ("gone", 1, 2.0, None), "A": ("new", None, None, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_games_of_single_platforms(spark, data_root, folder):
    best = defaultdict(dict)
    for r in jobs.load_catalog_csv(spark, f"{data_root}/{folder}").collect():
        for p in _names(r.platforms):
            name = trim(r.name)
            best[p][name] = max(best[p].get(name), r.n_ratings, key=low)
    want = {
        (p, i, name, n)
        for p, games in best.items()
        for i, (name, n) in enumerate(sorted(games.items(), key=lambda g: (g[1] is None, -(g[1] or 0), g[0]))[:10], 1)
    }
    assert {tuple(r) for r in jobs.platform_top_games(spark, f"{data_root}/{folder}").collect()} == want


def norm(s):
    return unicodedata.normalize("NFKC", s or "").lower()


def _mentions(content, title):
    spaced = r"[[\p{L}\p{N}]--\p{Han}]"
    left = f"(?<!{spaced})" if regex.match(spaced, title, regex.V1) else ""
    right = f"(?!{spaced})" if regex.match(spaced, title[-1], regex.V1) else ""
    return regex.search(left + regex.escape(title, literal_spaces=True) + right, content, regex.V1) is not None


def test_keyword_score(spark):
    docs = [(1, ["w"] * 3 + ["x"] * 7), (2, ["w"] + ["y"] * 29), (3, None)]
    got = {(r.g, r.word): (r["rank"], r.n, round(r.score, 6)) for r in corpus.keywords(spark.createDataFrame(docs, "g int, tokens array<string>"), "g").collect()}
    assert got[1, "w"] == (2, 3, 4.394449) and (2, "w") not in got and got[2, "y"][0] == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_length_profile(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    games = jobs.load_catalog_csv(spark, tables).where("content is not null")
    lengths = defaultdict(list)
    for r in games.select("file_no", text.segment_text("content", text._pattern(spark, tables)).alias("tokens")).collect():
        lengths[r.file_no].append(len(r.tokens))
    got = text.genre_review_length_profile(spark, tables).collect()
    assert {r.file_no for r in got} == {r.file_no for r in read_table(spark, tables, "genre_labels").collect()}
    for r in got:
        n = sorted(lengths[r.file_no])
        assert (r.n_reviews, r.n_tokens) == (len(n), sum(n))
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert (q is None) == (not n)
            if n:
                assert sum(x < q for x in n) <= (p + 0.001) * len(n) and sum(x <= q for x in n) >= (p - 0.001) * len(n) and q in n
