"""Naive Bayes classifiers, checked against a brute-force Python version of the formulas."""

from __future__ import annotations

import collections
import math
import os

import pytest

from playlens.jobs import classify as jobs
from playlens.plans import classify as plan
from playlens.plans.catalog import hash_split
from playlens.session import scratch_path
from pyspark.sql import functions as F


def brute_force(docs):
    """``docs``: (key, label, tokens, split).  Returns {key: (label, predicted, probability)}."""
    train = [d for d in docs if d[3] == "train"]
    n = len(train)
    vocab = {t for d in train for t in d[2]}
    doc_freq = collections.Counter(t for d in train for t in set(d[2]))
    idf = {t: math.log((n + 1) / (doc_freq[t] + 1)) for t in vocab}
    classes = sorted({d[1] for d in train})
    k, v = len(classes), len(vocab)
    n_c = collections.Counter(d[1] for d in train)
    w_ct, w_c = collections.defaultdict(float), collections.defaultdict(float)
    for _, label, tokens, _ in train:
        for t, c in collections.Counter(tokens).items():
            w_ct[label, t] += c * idf[t]
            w_c[label] += c * idf[t]
    out = {}
    for key, label, tokens, split in docs:
        if split != "test":
            continue
        tf = collections.Counter(t for t in tokens if t in vocab)
        scores = [
            math.log((n_c[c] + 1) / (n + k))
            + sum(m * idf[t] * math.log((w_ct[c, t] + 1) / (w_c[c] + v)) for t, m in tf.items())
            for c in classes
        ]
        best = max(range(k), key=lambda i: (scores[i], -i))
        top = max(scores)
        share = 1.0 / sum(math.exp(s - top) for s in scores)
        out[key] = (label, classes[best], share)
    return out


def _check(docs_df, key):
    rows = docs_df.withColumn("split", hash_split(F.col(key).cast("string"))).collect()
    expected = brute_force([(r[key], r.label, list(r.tokens), r.split) for r in rows])
    _, predictions = plan.train_and_predict(docs_df, key)
    got = {r[key]: (r.label, r.predicted, r.probability) for r in predictions.collect()}
    assert got.keys() == expected.keys()
    for k2, (label, predicted, prob) in expected.items():
        assert got[k2][:2] == (label, predicted), k2
        assert got[k2][2] == pytest.approx(prob, rel=1e-6, abs=1e-9)
    return predictions


def test_small_corpus_matches_brute_force(spark):
    # Invented token lists: repeated terms, an empty document and a term seen only in test rows.
    words = ["fast", "gun", "race", "car", "puzzle", "think", "slow", "story"]
    docs = []
    for i in range(60):
        label = ["Racing", "Puzzle", "Shooter"][i % 3]
        tokens = [words[(i * 7 + j) % len(words)] for j in range(i % 5)] + ([label.lower()] * (i % 3))
        if i == 13:
            tokens = []
        if i == 17:
            tokens = ["unseen-term"]
        docs.append((i, label, tokens))
    df = spark.createDataFrame(docs, "doc_id bigint, label string, tokens array<string>")
    _check(df, "doc_id")


def test_genre_classifier_matches_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = jobs.genre_documents(spark, tables, jobs._pattern(spark, tables))
    predictions = _check(docs, "doc_id")
    evaluation = {r.label: r for r in plan.evaluation(predictions).collect()}
    total = evaluation[None]
    rows = predictions.collect()
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    assert total.n_true == total.n_predicted == len(rows)
    assert total.precision == pytest.approx(accuracy) and total.recall == pytest.approx(accuracy)
    for label, r in evaluation.items():
        if label is None:
            continue
        assert r.n_true == sum(x.label == label for x in rows)
        assert r.n_predicted == sum(x.predicted == label for x in rows)
        assert r.n_correct == sum(x.label == label == x.predicted for x in rows)


def test_rating_classifier_matches_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    _check(jobs.rating_documents(spark, tables, jobs._pattern(spark, tables)), "content_id")


def test_reloaded_model_predicts_the_same(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    model, _ = jobs.fit_genre_classifier(spark, tables)
    docs = jobs.genre_documents(spark, tables, jobs._pattern(spark, tables))
    folder = scratch_path(spark, "model-test")
    model.save(folder)
    before = {r.doc_id: (r.predicted, r.probability) for r in plan.predict(model, docs, ["doc_id"]).collect()}
    after = {r.doc_id: (r.predicted, r.probability) for r in plan.predict(plan.BayesModel.load(spark, folder), docs, ["doc_id"]).collect()}
    assert before == after and len(before) > 0


def test_score_new_listings_covers_every_ingested_game(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    scored = jobs.score_new_listings(spark, tables)
    ingested = jobs.ingest_jobs.ingested(spark, tables)
    assert scored.count() == ingested.count()
    assert scored.where("predicted IS NULL OR probability IS NULL OR probability <= 0 OR probability > 1").count() == 0


def test_accuracy_is_reported_beside_the_predictions(spark, data_root):
    folder = scratch_path(spark, "report-test")
    rows = jobs.genre_review_classifier(spark, os.path.join(data_root, "sf0.001"), folder).collect()
    total = spark.read.parquet(f"{folder}/evaluation").where("label is null").first()
    assert total.n_true == len(rows) and total.n_correct == sum(r.label == r.predicted for r in rows)


def test_model_of_few_or_no_documents(spark):
    schema = "doc_id bigint, label string, tokens array<string>"
    docs = spark.createDataFrame([(1, "a", ["x"]), (1, "a", ["x"]), (2, "a", None)], schema)
    empty = plan.fit_classifier(docs.where("false"))
    assert [tuple(r) for r in plan.predict(empty, docs, ["doc_id"]).collect()] == [(1, None, None), (1, None, None), (2, None, None)]
    one = plan.predict(plan.fit_classifier(docs), docs, ["doc_id"]).collect()
    assert sorted(map(tuple, one)) == [(1, "a", 1.0), (1, "a", 1.0), (2, "a", 1.0)]
