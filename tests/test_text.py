"""Review-text jobs, checked against a brute-force Python segmenter and counts."""

from __future__ import annotations

import collections
import math
import os
import unicodedata

import pytest
import regex

from playlens.functions.text import segmentation_pattern, segment_text
from playlens.jobs import text as jobs
from playlens.plans import corpus as plan
from playlens.plans import reviews_sql
from playlens.sources.csv_io import read_count_lines, read_review_corpus, write_review_corpus, write_text_lines
from playlens.session import scratch_path
from tests.conftest import rows_of, sql_rows

HAN = regex.compile(r"\p{Han}")
LETTER_DIGIT = regex.compile(r"[\p{L}\p{N}]")


def norm(s):
    return unicodedata.normalize("NFKC", s or "").lower()


def brute_segment(text, words):
    t, out, i = norm(text), [], 0
    longest = max((len(w) for w in words), default=0)
    while i < len(t):
        for size in range(min(longest, len(t) - i), 0, -1):
            if t[i : i + size] in words:
                out.append(t[i : i + size])
                i += size
                break
        else:
            ch = t[i]
            if HAN.match(ch):
                out.append(ch)
                i += 1
            elif LETTER_DIGIT.match(ch):
                j = i
                while j < len(t) and LETTER_DIGIT.match(t[j]) and not HAN.match(t[j]):
                    j += 1
                out.append(t[i:j])
                i = j
            else:
                i += 1
    return out


def brute_lexicon(rows):
    return {w for w in (norm(r).strip() for r in rows) if w}


LEXICON = ["角色扮演", "角色", "扮演", "游戏", "画质", "精细"]


def test_fixture_sentences(spark):
    pattern = segmentation_pattern(sorted(LEXICON))
    df = spark.createDataFrame(
        [(1, "角色扮演游戏画质很精细"), (2, "ＰＳ４游戏, Über!"), (3, "，。！？"), (4, ""), (5, None)],
        "k int, s string",
    )
    got = {r.k: r.t for r in df.select("k", segment_text("s", pattern).alias("t")).collect()}
    assert got[1] == ["角色扮演", "游戏", "画质", "很", "精细"]
    assert got[2] == ["ps4", "游戏", "über"]
    assert got[3] == [] and got[4] == [] and got[5] == []


def test_case_and_width_never_change_tokens(spark):
    pattern = segmentation_pattern(["nova4", "pc"])
    df = spark.createDataFrame([("ＮＯＶＡ４ Pc PC nova4",)], "s string")
    assert df.select(segment_text("s", pattern).alias("t")).first().t == ["nova4", "pc", "pc", "nova4"]


def test_lexicon_words_with_regex_characters(spark):
    pattern = segmentation_pattern(["c++", "a.b", "100%", "x"])
    df = spark.createDataFrame([("c++ a.b 100% axb xy",)], "s string")
    want = ["c++", "a.b", "100%", "axb", "x", "y"]
    assert df.select(segment_text("s", pattern).alias("t")).first().t == want
    assert brute_segment("c++ a.b 100% axb xy", {"c++", "a.b", "100%", "x"}) == want


@pytest.fixture(scope="module")
def sf_lexicon(spark, sf001):
    rows = [r.word for r in spark.read.parquet(f"{sf001}/lexicon.parquet").collect()]
    return brute_lexicon(rows)


def test_segmentation_matches_brute_force_on_every_review(spark, sf001, sf_lexicon):
    got = jobs.segment_reviews(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/user_reviews.parquet").select("content_id", "content").collect()
    assert len(got) == len(raw)
    want = collections.Counter((r.content_id, tuple(brute_segment(r.content, sf_lexicon))) for r in raw)
    assert collections.Counter((r.content_id, tuple(r.tokens)) for r in got) == want


def test_tokenize_matches_python_regex(spark, sf001):
    got = collections.Counter((r.content_id, tuple(r.tokens)) for r in jobs.tokenize_reviews(spark, sf001).collect())
    raw = spark.read.parquet(f"{sf001}/user_reviews.parquet").select("content_id", "content").collect()
    runs = regex.compile(r"[\p{L}\p{N}]+")
    assert got == collections.Counter((r.content_id, tuple(runs.findall(norm(r.content)))) for r in raw)


def test_user_review_word_count_counts_distinct_rows(spark, sf001, sf_lexicon):
    got = {r.word: r.n for r in jobs.user_review_word_count(spark, sf001).collect()}
    rows = {tuple(r) for r in spark.read.parquet(f"{sf001}/user_reviews.parquet").collect()}
    want = collections.Counter()
    for r in rows:
        want.update(brute_segment(r[5], sf_lexicon))
    assert got == dict(want)


def test_review_word_count_lines_and_total(spark, sf001, sf_lexicon):
    counts = jobs.review_word_count(spark, sf001)
    rows = counts.collect()
    assert all(r.line == f"({r.word},{r.n})" for r in rows)
    contents = [r.content for r in jobs._corpus(spark, sf001).collect()]
    want = collections.Counter()
    for c in contents:
        want.update(brute_segment(c, sf_lexicon))
    assert {r.word: r.n for r in rows} == dict(want)


def test_count_lines_round_trip(spark):
    # Invented counts, one word holding a comma and a parenthesis.
    counts = spark.createDataFrame([("游戏", 3), ("a,b", 12), ("x)", 1)], "word string, n bigint")
    folder = scratch_path(spark, "count-lines-test")
    write_text_lines(plan.with_count_line(counts), "line", folder)
    back = read_count_lines(spark, f"{folder}*")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())


def test_corpus_round_trip_keeps_newlines_quotes_nulls_and_blanks(spark):
    # Invented review texts with CSV-hostile content.
    corpus = spark.createDataFrame(
        [(1, 0, 'a "quoted", word\nsecond line'), (1, 1, None), (1, 2, ""), (2, 0, "  padded  "), (2, 1, "back\\slash, x\n")],
        "file_no int, id bigint, content string",
    )
    folder = scratch_path(spark, "test-corpus")
    write_review_corpus(corpus, folder)
    back = sorted(tuple(r) for r in read_review_corpus(spark, folder).collect())
    assert back == sorted(tuple(r) for r in corpus.collect())


def test_tf_idf_laws(spark, sf001):
    tf = jobs.term_frequency(spark, sf001)
    weights = jobs.tf_idf(spark, sf001).collect()
    games = jobs._games(spark, sf001).count()
    docs_with = collections.Counter(r.term for r in tf.collect())
    for r in weights[:2000]:
        assert math.isclose(r.idf, math.log((games + 1) / (docs_with[r.term] + 1)), rel_tol=1e-12)
        assert (r.weight == 0) == (docs_with[r.term] == games)


def test_genre_top_words_ranks(spark, sf001, sf_lexicon):
    got = jobs.genre_top_words(spark, sf001).collect()
    corpus = jobs._corpus(spark, sf001).collect()
    per = collections.defaultdict(collections.Counter)
    for r in corpus:
        per[r.file_no].update(brute_segment(r.content, sf_lexicon))
    for f, counter in per.items():
        want = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        have = sorted(((r.rank, r.word, r.n) for r in got if r.file_no == f))
        assert [(w, n) for _, w, n in have] == want


def test_vocabulary_estimates_within_five_percent(spark, sf001, sf_lexicon):
    got = {r.file_no: r for r in jobs.approx_vocabulary_size(spark, sf001).collect()}
    corpus = jobs._corpus(spark, sf001).collect()
    per, total = collections.defaultdict(list), []
    for r in corpus:
        toks = brute_segment(r.content, sf_lexicon)
        per[r.file_no].extend(toks)
        total.extend(toks)
    for f, toks in list(per.items()) + [(None, total)]:
        assert got[f].n_tokens == len(toks)
        assert abs(got[f].n_words - len(set(toks))) <= 0.05 * len(set(toks))


def test_approx_top_words_is_exact(spark, sf001):
    counts = {r.word: r.n for r in jobs.user_review_word_count(spark, sf001).collect()}
    top = jobs.approx_top_words(spark, sf001).orderBy("rank").collect()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [(r.word, r.n) for r in top] == want and [r.rank for r in top] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["load_user_reviews", "review_month_profile", "reviewer_activity", "preview_reviews"])
def test_review_jobs_match_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    assert rows_of(getattr(jobs, name)(spark, tables)) == sql_rows(tables, getattr(reviews_sql, f"{name.upper()}_SQL"))


def test_term_of_every_document_is_salted(spark):
    rows = [(d, "every", 2) for d in range(50)] + [(d, f"own{d}", 1) for d in range(50)]
    weights = plan.tf_idf(spark.createDataFrame(rows, "doc_id bigint, term string, n bigint"), 50)
    got = {(r.doc_id, r.term): (r.n, round(r.weight, 9)) for r in weights.collect()}
    assert got == {(d, t): (n, round(n * math.log(51 / (51 if t == "every" else 2)), 9)) for d, t, n in rows}
    assert "__salt" in weights._jdf.queryExecution().executedPlan().toString()
