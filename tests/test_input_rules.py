"""Inputs at the edge of the parsing rules, and numbering of tables with more than the two key columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.operators.prefix import dense_index
from playlens.plans import corpus, ingest


def _pages(spark, bodies):
    rows = [(1, n, body) for n, body in enumerate(bodies, 1)]
    pages = spark.createDataFrame(rows, "genre_id int, page_no int, body string")
    return pages.withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp_ntz"))


def test_only_one_json_object_is_a_page(spark):
    bodies = ['{"games":[]}', ' {"games":[]}\n', '{"games":[]} xyz', '{"games":[]}{}', '{"games":[]},1', "", "[]", '{"games":']
    got = ingest.parse_fetches(_pages(spark, bodies)).orderBy("page_no").collect()
    assert [r.valid for r in got] == [True, True] + [False] * 6
    assert [r.reason for r in got[2:]] == ["not_json"] * 4 + ["not_listing", "not_json"]


def test_json_numbers_in_any_notation(spark):
    body = '{"games":[{"star":1e7,"rating":7.5,"n_ratings":120},{"star":"45","rating":"","n_ratings":"1e3"},{"star":true,"n_ratings":1.5}]}'
    labels = spark.createDataFrame([(1, 1, "Action")], "genre_id int, file_no int, label string")
    games = ingest.page_games(ingest.choose_pages(ingest.parse_fetches(_pages(spark, [body]))), labels).orderBy("pos").collect()
    assert [(g.star, g.rating, g.n_ratings) for g in games] == [(1e7, 7.5, 120), (45.0, None, None), (None, None, None)]


def test_vocabulary_of_a_genre_without_words(spark):
    rows = spark.createDataFrame([(1, 0, "词语"), (2, 0, None)], "file_no int, id bigint, content string")
    got = {r.file_no: (r.n_words, r.n_tokens) for r in corpus.approx_vocabulary_size(rows, "词语").collect()}
    assert got == {1: (1, 1), 2: (0, 0), None: (1, 1)}


def test_dense_index_of_a_wide_table(spark):
    n = 300_000
    rows = spark.range(n, numPartitions=7).select((F.col("id") % 3).alias("g"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = dense_index(rows, "g", "id", "at").agg(F.countDistinct("at"), F.min("at"), F.max("at"), F.count("text")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (n, 0, n - 1, n)
