"""URL rules and hard negatives against plain versions that compare everything."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from playlens.llm import jobs, negatives, urls


def _judge(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/a/b", "block"), ("www.example.net", "", "allow"),
    ("org", "/fr", "allow"), ("x.org", "/", "block"), ("work", "", "block"), ("a.b.c.d.work", "/é", "allow"),
]


@pytest.mark.parametrize("rules", [RULES, RULES[:1], []])
def test_urls_match_trying_every_rule(spark, rules):
    rng = random.Random(5)
    hosts = ["net", "example.net", "www.example.net", "Sub.WWW.example.net", "network", "org", "x.org", "y.x.org", "work", "a.b.c.d.work", "", "net.", "net:80", "é.net"]
    paths = ["", "/", "/en", "/en/", "/en/a/b", "/en/a/b/c", "/fr", "/french", "/é/", "/\U0010ffff", "?q=/en/", "#/en/", "/en/?a#b"]
    table = [None, "", "no scheme/en/", "://net/", "http://a://net/"] + [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    rows = [(i, u, "x") for i, u in enumerate(table)] + [(7, table[7], "x"), (7, table[7], "x"), (7, "http://net/", "x"), (None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, u, *_judge(u, rules)) for i, u, _ in rows), key=repr)


def test_rules_that_disagree_or_lack_a_part(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id bigint, url string")
    rules = spark.createDataFrame([("NET", "/", "allow"), ("net", "/", "block"), (None, "/", "allow"), ("a.net", None, "allow"), ("a.net", "/", None)], "host string, path string, verdict string")
    assert [tuple(r)[4:] for r in urls.judge_urls(pages, rules).collect()] == [("net/", "block")]
    assert urls.judge_urls(pages.where("false"), rules).collect() == []


def test_page_verdicts_of_the_tables(spark, data_root):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url").collect()
        got = jobs.page_verdicts(spark, f"{data_root}/{folder}").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(((i, *_judge(u, rules)) for i, u in rows), key=repr)


def _mine(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    used = []
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            used.append((i, [math.floor(256 * x) for x in v], label))
    out = []
    for i, v, label in used:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in used)
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            fits = [x for x in scored if x[2] != label and low * -s <= 100 * -x[0] <= high * -s][:negatives]
            out += [(i, p, r, n, -s, -t) for r, (t, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, spread_of, block", [(64, 1.0, 32_768), (5, 0.02, 8), (12, 3000.0, 32_768)])
def test_negatives_match_scoring_all_rows(spark, monkeypatch, size, spread_of, block):
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 50)
    rng = random.Random(size)
    rows = [(i, [rng.uniform(-spread_of, spread_of) + spread_of / 2 for _ in range(size)], rng.randrange(4)) for i in range(300)]
    rows += [(300 + i, rows[i][1], rng.randrange(4)) for i in range(60)]  # equal scores
    rows += [(1000, None, 1), (1001, [1.0] * size, None), (1002, [float("nan")] * size, 1), (1010, [None] * size, 1), (1020, [float("-inf")] * size, 1), (1030, [], 2), (1031, [1.0], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, label int, slot int")
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _mine(rows, lambda i: i % 10 == 0)


def test_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert negatives.hard_negatives(table, F.lit(True)).collect() == []
