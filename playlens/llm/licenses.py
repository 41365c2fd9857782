"""Licence wording in texts, found with automata compiled from licence templates.

A template is written in a small markup over words: plain words are mandatory,
``<<beginOptional>>`` ... ``<<endOptional>>`` encloses wording that may be left out (it may be
nested), and ``<<var;words=1-8>>`` stands for that many words of any kind.  A template becomes an
automaton over words; a text is accepted from a word on if the automaton's mandatory wording
follows exactly, and the longest acceptance counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from playlens.llm.texts import map_texts

# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
AS_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+)-(\d+))>>")


class Template(NamedTuple):
    label: str
    markup: str


PHRASES = [
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
]

NOTICES = [
    Template("apache-2.0", "apache license <<beginOptional>>version<<endOptional>> 2 <<beginOptional>>0<<endOptional>>"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "cc by nc <<beginOptional>><<var;words=1-1>> 0<<endOptional>>"),
    Template("cc-by-sa", "cc by sa <<beginOptional>><<var;words=1-1>> 0<<endOptional>>"),
    Template("copyright-notice", "copyright <<var;words=1-12>> all rights reserved"),
    Template("gpl-2.0", "gnu general public license <<beginOptional>>as published by the free software foundation either<<endOptional>> <<beginOptional>>version<<endOptional>> 2"),
    Template("gpl-3.0", "gnu general public license <<beginOptional>>as published by the free software foundation either<<endOptional>> <<beginOptional>>version<<endOptional>> 3"),
    Template("lgpl", "gnu <<var;words=1-1>> general public license"),
    Template("mit", "under the <<beginOptional>>terms of the<<endOptional>> mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files <<beginOptional>>the software<<endOptional>> to deal in the <<var;words=1-1>> without restriction"),
]


class Automaton:
    """States are numbered; ``steps[s]`` maps a word, or None for any word, to next states, and
    ``skips[s]`` are the states reached without a word.  The last state accepts."""

    def __init__(self, markup: str) -> None:
        self.steps: list[dict[bytes | None, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        at = 0
        for mark in [*MARKUP.finditer(markup), None]:
            for word in markup[at : mark.start() if mark else None].encode().translate(AS_WORDS).split():
                self._step(word)
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(len(self.steps) - 1)
            elif mark[1] == "endOptional":
                self._state()  # a state of its own, so that a later option does not leak into this one
                self.skips[-2].add(len(self.steps) - 1)
                self.skips[opened.pop()].add(len(self.steps) - 1)
            else:
                fewest, most = int(mark[2]), int(mark[3])
                leave = []
                for i in range(most):
                    if i >= fewest:
                        leave.append(len(self.steps) - 1)
                    self._step(None)
                for state in leave:
                    self.skips[state].add(len(self.steps) - 1)
        if opened:
            raise ValueError("an optional region is not closed")
        self.begin = self._closed({0})
        self.first = {word for s in self.begin for word in self.steps[s]}
        if None in self.first or len(self.steps) - 1 in self.begin:
            raise ValueError("a template must begin with a mandatory word or a choice of words")

    def _state(self) -> None:
        self.steps.append({})
        self.skips.append(set())

    def _step(self, word: bytes | None) -> None:
        self._state()
        self.steps[-2].setdefault(word, set()).add(len(self.steps) - 1)

    def _closed(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.skips[todo.pop()] - seen:
                seen.add(s)
                todo.append(s)
        return seen

    def longest(self, words: list[bytes], start: int) -> int:
        """How many words from ``start`` on the automaton accepts at most; 0 for none."""
        states, best = self.begin, 0
        for n, word in enumerate(words[start : start + len(self.steps)], 1):
            states = self._closed({t for s in states for w in (word, None) for t in self.steps[s].get(w, ())})
            if not states:
                break
            if len(self.steps) - 1 in states:
                best = n
        return best


def scan(docs: DataFrame, templates: list[Template], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, matches)``: every place of every whole text that a template accepts, as
    ``(template, label, start, n_words)`` with the template's position in ``templates`` and words
    counted from 0.  A text without licence wording has an empty list."""

    def task(batches: Iterator) -> Iterator[dict[str, pa.Array]]:
        automata = [Automaton(t.markup) for t in templates]
        starts: dict[bytes, list[int]] = {}
        for k, automaton in enumerate(automata):
            for word in automaton.first:
                starts.setdefault(word, []).append(k)
        for ids, texts in batches:
            counts, found = [], []
            for text in texts:
                words = text.translate(AS_WORDS).split()
                counts.append(len(words))
                found.append(
                    [
                        {"template": k, "label": templates[k].label, "start": i, "n_words": n}
                        for i, word in enumerate(words)
                        if word in starts
                        for k in starts[word]
                        if (n := automata[k].longest(words, i))
                    ]
                )
            kind = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())]))
            yield {"doc_id": ids, "n_words": pa.array(counts, pa.int64()), "matches": pa.array(found, kind)}

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, matches array<struct<template:int,label:string,start:bigint,n_words:bigint>>"
    return map_texts(docs, task, schema, id_col, text_col)
