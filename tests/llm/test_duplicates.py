"""Exact copies, near copies and fingerprints against versions that compare everything."""

from __future__ import annotations

import hashlib
import pickle
import random
import re
import zlib
from collections import defaultdict

import pytest

from playlens.llm import components, exact, jaccard, jobs, sketch, spotsigs
from playlens.llm.texts import word_hashes


def _groups(rows):
    ids = defaultdict(list)
    for i, text in rows:
        ids[text or ""].append(i)
    return {(i, max(g), len(g), i == max(g)) for g in ids.values() for i in g}


@pytest.mark.parametrize("block", [3, 1024])
def test_equal_texts_share_a_name(documents, block, monkeypatch):
    monkeypatch.setattr(exact.text_names, "__defaults__", ("doc_id", "text", block))
    rng = random.Random(1)
    texts = [None, "", " ", "\n", "a", "aa", "é" * 7, "é" * 8, "abcabc", "abcabd", "abcabc", "😀" * 5, "😀" * 5, "x" * 5000, "x" * 5001, "x" * 5000]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(150)]
    got = exact.duplicate_groups(documents(texts)).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == _groups(enumerate(texts))


def test_exact_duplicates_of_the_tables(spark, data_root, sample):
    for folder, docs in sample.items():
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").distinct().collect()]
        got = jobs.exact_duplicates(spark, f"{data_root}/{folder}").distinct().collect()
        assert {tuple(r)[:4] for r in got} == _groups(rows)
        digest = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}
        assert all(r.text_sha256 == digest[r.doc_id] for r in got)


def test_exact_duplicates_with_odd_ids(documents):
    assert exact.duplicate_groups(documents([])).collect() == []
    got = exact.duplicate_groups(documents(["a", "a", "b", "a"], [1, 1, None, None])).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 2, True), (None, 1, 2, False), (None, None, 1, True)]


def test_digests_stay_with_their_text(documents, monkeypatch):
    monkeypatch.setattr(jobs, "_documents", lambda spark, tables: documents(["a", "b", "a", None], [1, 1, None, 2]))
    got = {(r.doc_id, r.keep_id, r.text_sha256) for r in jobs.exact_duplicates(None, "").collect()}
    a, b, empty = (hashlib.sha256(t).hexdigest() for t in (b"a", b"b", b""))
    assert got == {(1, 1, a), (1, 1, b), (None, 1, a), (2, 2, empty)}


def test_components_follow_long_chains(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 9), (9, 8), (5, 5)]
    rng.shuffle(chain)
    got = dict(components.components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {7: 7, 8: 7, 9: 7}


def _near(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("percent, blocks", [(80, 2000), (90, 2000), (80, 7), (50, 5)])
def test_near_copies_match_comparing_all_pairs(documents, percent, blocks, monkeypatch):
    monkeypatch.setattr(jaccard, "LIST_BLOCK", blocks)
    rng = random.Random(percent)
    texts = [None, "", " ", "one", "One", "one two", "one two three"]
    for _ in range(6):
        base = [str(rng.randrange(400)) for _ in range(rng.randrange(20, 90))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = str(rng.randrange(10_000))
            texts.append(" ".join(words))
    got = jaccard.similar_groups(documents(texts), n=3, percent=percent, sketch_bits=16).collect()
    assert {tuple(r) for r in got} == _near(enumerate(texts), 3, percent)


def test_near_duplicates_of_the_tables(spark, data_root, sample):
    for folder, docs in sample.items():
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        assert {tuple(r) for r in jobs.near_duplicates(spark, f"{data_root}/{folder}").collect()} == _near(rows, 3, 90)


def test_versions_of_a_text_below_the_threshold_are_hardly_compared(documents, monkeypatch):
    rng = random.Random(5)
    base = [str(rng.randrange(10**6)) for _ in range(400)]
    texts = []
    for _ in range(80):
        words = list(base)
        for k in rng.sample(range(400), 14):
            words[k] = str(rng.randrange(10**6))
        texts.append(" ".join(words))
    compared, linked = [], jaccard._linked
    monkeypatch.setattr(jaccard, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    got = jaccard.similar_groups(documents(texts), n=5, percent=80, sketch_bits=20).collect()
    assert {tuple(r) for r in got} == _near(enumerate(texts), 5, 80)
    assert sum(compared) < 4 * len(texts)  # of 3160 pairs


def test_near_copies_without_rows_or_with_equal_ids(documents):
    assert jaccard.similar_groups(documents([]), sketch_bits=16).collect() == []
    got = jaccard.similar_groups(documents(["a b c d e f", "a b c d e f", "z"], [4, 4, 4]), sketch_bits=16).collect()
    assert sorted(map(tuple, got)) == [(4, 1, 4), (4, 2, 4), (4, 2, 4)]


def test_signatures_follow_anchors(spark):
    def count(text):
        return len(spark.range(1).select(spotsigs.signatures(spotsigs.F.lit(text)).alias("s")).first().s)

    assert count("") == count("the of and") == 0
    assert count("House") == 1
    assert count("At the big house, a small garden") == 4  # the start, at and the, each with big house; a with small garden
    assert count("de " * 5000 + "casa") <= 2
    for n in (3, 8, 9, 30):  # every function word of a run is an anchor, however long the run
        assert count("house " + " ".join(spotsigs.ANCHORS[:n]) + " lamp") == count("house lamp") + n


def _plain_signatures(text):
    words = re.findall(r"[^\W_]+", text.lower())
    content = [w for w in words if w not in spotsigs.ANCHORS]
    out, anchors, i = set(), {""}, 0
    for w in words:
        if w in spotsigs.ANCHORS:
            anchors.add(w)
            continue
        if i and zlib.crc32(content[i - 1].encode()) % spotsigs.ANCHOR_EVERY == 0:
            anchors.add(content[i - 1])
        out |= {zlib.crc32(" ".join([a, *content[i : i + 2]]).encode()) - (1 << 31) for a in anchors}
        anchors, i = set(), i + 1
    return sorted(out)


def test_signatures_match_a_plain_version(spark, documents):
    rng = random.Random(9)
    words = [*spotsigs.ANCHORS[:12], *("house lamp été maison über straße 12 x garden small big река дом".split())]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", ",", " -", "."]) for _ in range(rng.randrange(80))) for _ in range(60)]
    docs = documents([*texts, "", " ", "the", "The  House!"])
    for r in docs.select("text", spotsigs.signatures(spotsigs.F.col("text")).alias("s")).collect():
        assert r.s == _plain_signatures(r.text)


def test_texts_without_function_words_are_fingerprinted_throughout(spark):
    rng = random.Random(4)
    for letters in ("bcdfgklmrst", "абвгдежзик"):
        word = lambda: "".join(rng.choice(letters) for _ in range(6))
        start, middle, end, other = (" ".join(word() for _ in range(n)) for n in (2, 60, 30, 90))
        rows = [(f"{start} {middle} {end}", f"{start} {middle} {other[:200]}", f"{start} {other}")]
        a, b, c = (spotsigs.signatures(spotsigs.F.col(x)) for x in "abc")
        got = spark.createDataFrame(rows, "a string, b string, c string").select(spotsigs.F.size(a), spotsigs.likeness(a, b), spotsigs.likeness(a, c)).first()
        assert got[0] > 10 and 0.3 < got[1] < 1 and got[2] < 0.1


def test_fingerprints_of_texts_and_edits(spark, data_root, sample):
    for folder, docs in sample.items():
        rows = sorted(((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()), reverse=True)
        following = dict(zip((i for i, _ in rows), (t for _, t in rows[1:] + rows[:1])))
        got = jobs.spot_fingerprints(spark, f"{data_root}/{folder}").collect()
        assert len(got) == len(rows)
        texts, prints = dict(rows), {}
        for r in got:
            text = texts[r.doc_id]
            cut = len(text) // 3
            edited = text[: len(text) - cut] + following[r.doc_id][:cut]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert prints.setdefault(text, r.fingerprint) == r.fingerprint
            assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        assert sum(r.near_edited > r.near_next for r in got) > 0.8 * len(got)


def test_next_rows_wrap_around(documents):
    for ids in ([3], [5, 1, 9_000_000], [], [*range(-5, 2500), 10**15, 10**15 + 7]):
        docs = documents([f"t{i}" for i in ids], ids)
        got = {r.doc_id: r.next_text for r in spotsigs.with_next(docs.select("doc_id", "text"), "doc_id", ["text"]).collect()}
        down = sorted(ids, reverse=True)
        assert got == {i: f"t{j}" for i, j in zip(down, down[1:] + down[:1])}
def test_common_hashes_stand_out_in_a_sketch_with_far_fewer_cells(spark):
    words = " ".join(map(str, range(300_000)))
    texts = spark.createDataFrame([(words.encode(),)] + [(b"common " * 500,)] * 4, "text binary")
    counts = sketch.count_min(texts, lambda: lambda text: word_hashes(text.split()), bits=16, rows=1, above_mean=True)
    rare = counts.level(word_hashes(words.encode().split()))
    assert counts.level(word_hashes([b"common"]))[0] >= 8
    assert (rare <= 2).mean() > 0.99


def test_a_sketch_of_few_hashes_is_small_to_pass_on(spark):
    texts = spark.createDataFrame([(" ".join(map(str, range(k, k + 2000))).encode(),) for k in (0, 1000)], "text binary")
    counts = sketch.count_min(texts, lambda: lambda text: word_hashes(text.split()), bits=24)
    passed = pickle.dumps(counts)
    assert len(passed) < 1_000_000  # of 16 MB
    level = pickle.loads(passed).level(word_hashes([str(k).encode() for k in range(3000)]))
    assert (level[1000:2000] == 1).all() and (level == 0).sum() > 1900
