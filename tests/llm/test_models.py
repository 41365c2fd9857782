"""Quality model, language mix, shards and the whole pipeline."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from playlens.llm import jobs, mixing, quality, sharding


def test_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = jobs.quality_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    rows = scored.select("predicted", "quality").collect()
    right = {q: np.mean([r.predicted == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[0] > 0.95 and right[1] > 0.98


def test_attention_finds_the_passage_that_decides():
    rng = np.random.default_rng(0)
    bags = [rng.normal(0, 1, (rng.integers(1, 12), quality.FEATURES)) for _ in range(400)]
    labels = np.arange(400) % 2
    for bag, label in zip(bags, labels):
        bag[rng.integers(len(bag)), 0] = 6.0 if label == 0 else 0.0
    model = quality.AttentionModel().fit(bags, labels)
    assert np.mean((model.score(bags) > 0.5) == labels) > 0.95


def test_quality_of_odd_texts(spark, documents):
    docs = documents([None, "", "word", "w " * 100_000])
    model = quality.train(docs.selectExpr("doc_id", "text", "cast(null as int) as label"))
    rows = docs.select(quality.scorer(model, spark).alias("s")).collect()
    assert len(rows) == 4 and all(0 <= r.s <= 1 for r in rows)
    assert documents([]).select(quality.scorer(model, spark)).collect() == []


def test_rates_reach_their_targets(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        p = rng.random() ** 4
        rows.append((i, rng.randrange(1, 500), [1 - p, p]))
    table = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint, posterior array<double>")
    for share in (0.3, 0.6):
        mix = mixing.fit_mix(table, ["a", "b"], {"a": 1 - share, "b": share})
        rates = {r.doc_id: r.rate for r in table.select("doc_id", mix.rate(table.posterior).alias("rate")).collect()}
        totals = np.sum([rates[i] * n * np.array(p) for i, n, p in rows], axis=0)
        assert min(rates.values()) >= 0
        assert totals[1] / totals.sum() == pytest.approx(share, abs=0.01)
    assert mixing.fit_mix(table.limit(0), ["a", "b"], {"a": 1}).moves == []


def test_domains_without_a_target_keep_their_share():
    now, domains = np.array([50.0, 30, 20]), ["a", "b", "other"]
    assert mixing.wanted_shares(now, domains, {"a": 1, "b": 3}) == pytest.approx([0.2, 0.6, 0.2])
    assert mixing.wanted_shares(now, domains, {"unknown": 1}) == pytest.approx([0.5, 0.3, 0.2])
    assert mixing.wanted_shares(now, domains, {"a": 1, "b": 0}) == pytest.approx([0.8, 0, 0.2])


def test_languages_are_mixed_by_repeating_whole_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    out = corpus_pipeline.mix_languages(spark, docs, f"{data_root}/sf0.01")
    assert out.columns == docs.columns
    assert out.distinct().count() == docs.distinct().count() and out.select("doc_id").distinct().count() == docs.count()
    chars = dict(out.groupBy("lang").agg({"n_chars": "sum"}).collect())
    for lang, share in jobs.LANGUAGE_TARGETS.items():
        assert chars[lang] / sum(chars.values()) == pytest.approx(share, abs=0.05)


@pytest.mark.parametrize("lang", ["if(lang = 'es', 'it', lang)", "'xx'", "string(null)"])
def test_mix_drops_no_document_of_other_languages(spark, data_root, lang):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("lang", mixing.F.expr(lang))
    out = corpus_pipeline.mix_languages(spark, docs, "")
    assert out.select("doc_id").distinct().count() == docs.count()


def test_a_sample_leaves_all_other_texts_where_they_are(documents):
    ids = [*range(500), *[None] * 500]
    docs = documents([f"text {i}" for i in range(1000)], ids)
    drawn = {(r.doc_id, r.text) for r in mixing.draw(docs, 40, "doc_id", "text").collect()}
    more = {(r.doc_id, r.text) for r in mixing.draw(docs.repartition(7), 700, "doc_id", "text").collect()}
    assert len(drawn) == 40 and len(more) == 700 and drawn < more
    assert mixing.draw(docs.limit(0), 40, "doc_id", "text").collect() == []


def test_shards_are_even_and_stable(documents):
    names = {f"s{i}": 1 for i in range(10)}
    table = sharding.fill_table(names, 10_007)
    assert set(np.bincount(table)) <= {1000, 1001}
    kept = sorted(names)[:4] + sorted(names)[5:]
    less = sharding.fill_table(dict.fromkeys(kept, 1), 10_007)
    before, after = np.array(sorted(names))[table], np.array(kept)[less]
    assert np.mean(before[before != "s4"] == after[before != "s4"]) > 0.8
    heavy = np.bincount(sharding.fill_table({"a": 1, "b": 3}, 10_007))
    assert heavy[1] == pytest.approx(3 * heavy[0], rel=0.01)
    got = sharding.assign(documents(["x"] * 4, [1, 1, None, 2]), names).collect()
    assert len(got) == 4 and len({r.shard for r in got if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.fill_table(names, 10_000)


def test_pipeline_keeps_good_single_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    out = corpus_pipeline.run(spark, tables)
    ids = Counter(r.doc_id for r in out.select("doc_id").collect())
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 0").collect()
    assert len(ids) > 500 and sum(r.doc_id in ids for r in labels) < 0.1 * len(labels)
    texts = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect() if r.doc_id in ids]
    assert len(texts) == len(set(texts))


def test_one_row_stays_of_equal_texts(spark, documents):
    texts = ["a", "a", "a", "b", "b", "c", "c", "d", "e", None, ""]
    ids = [1, 1, 2, 3, 3, None, None, None, 5, 6, 6]
    for more in (0, 1000):
        out = corpus_pipeline.drop_exact_copies(spark, documents(texts + ["e"] * more, ids + [5] * more), "")
        assert sorted(((r.doc_id, r.text or "") for r in out.collect()), key=str) == [(2, "a"), (3, "b"), (5, "e"), (6, ""), (None, "c"), (None, "d")]
    out = corpus_pipeline.drop_exact_copies(spark, documents(["a", "a"], [None, 4]), "")
    assert [(r.doc_id, r.text) for r in out.collect()] == [(4, "a")]


def test_near_copies_are_told_apart_under_one_id(spark, documents):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(100)) for x in "abcd")
    texts = [a, a + " end", b, c, c + " end", d, d + " end", d + " stop", "alone", None]
    ids = [1, 2, 2, 3, 3, None, None, 4, None, None]
    rows = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, documents(texts, ids), "").collect()]
    assert len(rows) == 6 and len([i for i, t in rows if i == 3 and t.startswith(c)]) == 1
    assert {(1, a), (2, b), (4, d + " stop"), (None, "alone"), (None, None)} < set(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_rows_and_no_rows(spark, data_root, name, stage):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert stage(spark, docs, tables).count() > 0
    assert stage(spark, docs.limit(0), tables).count() == 0
