"""Related games, word candidates and regrouped games against plain Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from playlens.functions.text import segment_text
from playlens.jobs import catalog as jobs
from playlens.jobs import text
from playlens.plans import new_words, regroup
from playlens.sources.tables import read_table
from tests.test_games import _mentions


def _related(pairs, k=10):
    users = defaultdict(set)
    for user, title in pairs:
        users[title].add(user)
    out = set()
    for a in users:
        found = []
        for b in users:
            both = len(users[a] & users[b])
            if a != b and both >= 2 and not _mentions(a, b) and not _mentions(b, a):
                found.append((-both / len(users[a] | users[b]), -both, b))
        out |= {(a, i, b, -n, -s) for i, (s, n, b) in enumerate(sorted(found)[:k], 1)}
    return out


def _candidates(texts, known):
    counts, beside, total = Counter(), defaultdict(lambda: (Counter(), Counter())), 0
    for t in texts:
        han = [regex.match(r"\p{Han}", c) is not None for c in t]
        total += sum(han)
        for i in range(len(t)):
            for k in range(1, 5):
                if i + k <= len(t) and all(han[i : i + k]):
                    w = t[i : i + k]
                    counts[w] += 1
                    beside[w][0][t[i - 1] if i and han[i - 1] else ""] += 1
                    beside[w][1][t[i + k] if i + k < len(t) and han[i + k] else ""] += 1
    out = {}
    for w, n in counts.items():
        if len(w) > 1 and n >= 20:
            cohesion = min(n * total / (counts[w[:i]] * counts[w[i:]]) for i in range(1, len(w)))
            freedom = min(-sum(x / n * math.log(x / n) for x in c.values()) for c in beside[w])
            if cohesion >= 10 and freedom >= 1:
                out[w] = (n, round(cohesion, 6), round(freedom, 6), w in known)
    return out


def test_words_in_short_texts(spark):
    # Invented texts: one word among changing neighbours, some of them outside the basic plane.
    around = "天地人山水火木金土日月\U00020000"
    texts = [f"{a}游戏{b}" for a in around for b in around[:3]] + [None, "", "游戏", "a游戏1", "游 戏", "ＡＢ游戏。游戏"] + [around] * 5
    reviews = spark.createDataFrame([(t,) for t in texts], "content string")
    lexicon = spark.createDataFrame([(" 游戏 ",), (None,)], "word string")
    got = {r.word: (r.n, round(r.cohesion, 6), round(r.freedom, 6), r.known) for r in new_words.word_candidates(reviews, lexicon, cohesion=1.0).collect()}
    assert got["游戏"][0] == 40 and got["游戏"][3]
    counts = {r.s: r.n for r in new_words.han_strings(reviews, 5).collect()}
    assert counts["\U00020000"] == 8 and counts["木金土日月"] == 5 and max(map(len, counts)) == 5
    assert new_words.word_candidates(reviews.limit(0), lexicon).collect() == []


def test_rare_strings_are_dropped_where_they_are_counted(spark):
    # Invented texts.  The character 天 is frequent only over all the pairs that it begins.
    reviews = spark.createDataFrame([("天地人",), ("天山",), ("天水",), ("地人",), ("天",)], "content string")
    assert {r.s: r.n for r in new_words.han_strings(reviews, 3, least=2).collect()} == {"天": 4, "地": 2, "人": 2, "地人": 2}


def _regrouped(games, steps=10):
    """``games``: (key, group, tokens)."""
    groups = sorted({g for _, g, _ in games})
    now = [g for _, g, _ in games]
    vocabulary = len({w for _, _, t in games for w in t})
    for _ in range(steps):
        size, words = Counter(now), defaultdict(Counter)
        for g, (_, _, tokens) in zip(now, games):
            words[g].update(tokens)
        total = {g: sum(words[g].values()) for g in groups}
        moved = []
        for _, _, tokens in games:
            score = {
                g: math.log((size[g] + 1) / (len(games) + len(groups))) + sum(math.log((words[g][w] + 1) / (total[g] + vocabulary)) for w in tokens) for g in groups
            }
            moved.append(min(g for g in groups if score[g] >= max(score.values()) - 1e-6))
        now = moved
    return {key: g for (key, _, _), g in zip(games, now)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_regrouped_games(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    games = jobs.load_catalog_csv(spark, tables)
    tokens = games.select("file_no", "id", segment_text("content", text._pattern(spark, tables)).alias("tokens")).collect()
    labels = {r.file_no: r.label for r in read_table(spark, tables, "genre_labels").collect()}
    want = _regrouped([((r.file_no, r.id), r.file_no, r.tokens) for r in tokens])
    got = text.regroup_games_by_review(spark, tables).collect()
    assert len(got) == len(tokens) and {(r.file_no, r.id): r.group_no for r in got} == want
    assert all(r.group_label == labels.get(r.group_no) for r in got)


def test_regrouping_no_games(spark):
    games = spark.createDataFrame([], "file_no int, id bigint, name string, content string")
    genres = spark.createDataFrame([(1, 1, "G")], "genre_id int, file_no int, label string")
    assert regroup.regroup_by_review(games, genres, r"\w+").collect() == []


def test_a_step_moves_one_row_per_game(spark, monkeypatch):
    # Invented words: 40 games of 30 words each, in two groups.
    words = spark.range(1200).selectExpr("id div 30 game", "concat('w', id % 30 + id div 600 * 10) word", "id % 3 + 1 n").repartition("game").cache()
    games = spark.range(40).selectExpr("id game", "60L n_tokens", "cast(id % 2 as int) now").cache()
    step = lambda: regroup._step(words, games, [1, 2], 40)
    joins = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("__salt")
    sent, few = step(), {tuple(r) for r in step().collect()}
    monkeypatch.setattr(regroup, "SENT_WEIGHTS", 0)
    assert joins(sent) == 0 and joins(step()) > 0
    assert {tuple(r) for r in step().collect()} == few and len(few) == 40
