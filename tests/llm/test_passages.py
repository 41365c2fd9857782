"""Repeated passages against a plain search through all runs of words."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from playlens.llm import passages


def _passages(texts, m):
    """Lengthen each repeated run to both sides while no run in it changes its number of places."""
    words = [(t or "").split() for t in texts]
    places = defaultdict(list)
    for d, w in enumerate(words):
        for i in range(len(w) - m + 1):
            places[tuple(w[i : i + m])].append((d, i))

    def count(run):
        return sum(tuple(w[i : i + len(run)]) == run for w in words for i in range(len(w) - len(run) + 1))

    found = set()
    for run, at in places.items():
        if len(at) < 2:
            continue
        d, start = at[0]
        end = start + m

        def holds(a, b):
            same = all(len(places[tuple(words[d][i : i + m])]) == len(at) for i in (a, b - m))
            return same and count(tuple(words[d][a:b])) == len(at)

        while end < len(words[d]) and holds(start, end + 1):
            end += 1
        while start > 0 and holds(start - 1, end):
            start -= 1
        found.add((" ".join(words[d][start:end]), len(at), len({x for x, _ in at})))
    return found


@pytest.mark.parametrize("m", [2, 5])
def test_passages_match_a_plain_search(documents, m):
    rng = random.Random(m)
    base = [str(rng.randrange(60)) for _ in range(60)]
    texts = [None, "", "a", "a b c d", "x a b c y", "b c", "r r r r r r r r", "é　ü ö é ü ö", "é ü ö é ü ö"]
    for _ in range(12):
        i, j = sorted(rng.sample(range(60), 2))
        texts.append(" ".join([*base[i:j], str(rng.randrange(60)), *base[j - 3 : j + 9]]))
    rows = passages.repeated_passages(documents(texts, [7] * len(texts)), least=m, sketch_bits=16).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == _passages(texts, m)


def test_no_passages_without_rows(documents):
    assert passages.repeated_passages(documents([]), sketch_bits=16).collect() == []
