"""Collocations against counting every phrase, and the filters' lossless storage."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playlens.llm import jobs, phrases


def _collocations(rows, least, top, covered):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            run = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(run)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(run[i : i + n]) for i in range(len(run) - n + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        around = Counter()
        for p, a in often.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    around[p[i : i + m]] = max(around[p[i : i + m]], a)
        scored = []
        for p, a in often.items():
            if p in around and 100 * around[p] >= covered * a:
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, r, p.decode(), -a, left, right, words[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("chunk, entries", [(2_000_000, 2_000_000), (300, 100)])
def test_collocations_match_counting_everything(spark, monkeypatch, chunk, entries):
    monkeypatch.setattr(phrases, "WORDS_PER_CHUNK", chunk)
    monkeypatch.setattr(phrases, "ENTRIES_PER_RANGE", entries)
    rng = random.Random(chunk)
    words = ["the", "The", "of", "new", "york", "city", "é", "\U0001f600", "a-b", "x", "\x00", " "]
    text = lambda: "".join(rng.choice(words) + rng.choice([" "] * 12 + [". ", "\n", "\t", ", ", "\r\n", "  "]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "fr", None, "und"]), text()) for _ in range(300)] + [("en", None), ("de", ""), ("en", "new york city hall " * 500)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, n int, word string")
    got = phrases.collocations(docs, least=10, top=50, covered=80)
    assert set(map(tuple, got.collect())) == _collocations(rows, 10, 50, 80)


def test_collocations_of_the_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("lang", "text").collect()
        got = jobs.frequent_phrases(spark, f"{data_root}/{folder}").collect()
        assert set(map(tuple, got)) == _collocations(rows, 30, 2000, 80) and len(got) == len(set(got)) > 30


def test_collocations_of_tables_without_phrases(spark):
    docs = spark.createDataFrame([(None, None)], "lang string, text string")
    assert phrases.collocations(docs).collect() == phrases.collocations(docs.where("false")).collect() == []


@pytest.mark.parametrize("bits, range_bits", [(2, 1), (8, 0), (36, 5), (62, 3)])
def test_filters_store_without_loss(bits, range_bits):
    rng = np.random.default_rng(bits)
    x = rng.integers(0, 1 << bits, 5000, dtype=np.uint64)
    assert (phrases.restore(phrases.permute(x, bits), bits) == x).all() and phrases.permute(x, bits).max() < 1 << bits
    assert len(set(phrases.permute(np.arange(4, dtype=np.uint64), 2).tolist())) == 4
    rest = rng.integers(0, 3, 5000, dtype=np.uint64) % np.uint64(1 << bits)
    whole = phrases.Filter.of(x, rest)
    assert Counter(zip(x.tolist(), rest.tolist())) == dict(zip(zip(whole.key.tolist(), whole.rest.tolist()), whole.n.tolist()))
    parts = [phrases.Filter.read(r, bits, range_bits) for r in whole.ranges(bits, range_bits)]
    for name in ("key", "rest", "n"):
        assert (np.concatenate([getattr(p, name) for p in parts]) == getattr(whole, name)).all()
