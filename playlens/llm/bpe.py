"""Byte-pair encoding and decoding with a published vocabulary.

A token can only cover a place in a text if the two bytes around that place stand side by
side inside some token.  Byte pairs that no token contains therefore mark certain cuts.  Texts are
cut where the vocabulary's pattern ends a word, words are cut again at the byte pairs that no
token contains, each fragment is encoded on its own, and the ids are concatenated: the same ids
as encoding the whole text.  Words repeat far more often than texts, so each Python worker keeps
those it has met (a bounded number), and a long text costs no more per word than a short one.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from playlens.llm.texts import map_texts

# Below the first combining mark, texts are in composed form already, and the tokenizers library and
# the regex module agree on what is a letter, a number and white space.
BEYOND_LATIN = re.compile("[^\x00-\u02ff]")
REMEMBERED = 300_000


def read_tokenizer(path: str) -> str:
    """The JSON definition of a BPE tokenizer, to be handed to :func:`encode` and :func:`decode`."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    spec = json.loads(definition)
    model = spec["model"]
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = [(p["type"], p.get("behavior"), p.get("invert")) for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if (
        model["type"] != "BPE"
        or model.get("continuing_subword_prefix")
        or not model.get("end_of_word_suffix")
        or steps != ["NFC", "Replace", "Lowercase"]
        or splits != [("Split", "Removed", True), ("ByteLevel", None, None)]
        or any(t["normalized"] for t in spec["added_tokens"])
    ):
        raise ValueError("only lower-case BPE vocabularies with word ends are supported")
    return definition


class WordEncoder(dict):
    """Maps a word, as the vocabulary's pattern splits texts, to the little-endian 32-bit ids of its tokens."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        whole = Tokenizer.from_str(definition)
        self._normalize, self._split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._added = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, self._added)) + ")")
        suffix = model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._end = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix)
        self._inner = BPE(vocab=model["vocab"], merges=merges)
        bodies = (t.removesuffix(suffix) for t in model["vocab"])
        self._joined = {pair for body in bodies for pair in zip(body, body[1:])}
        self._encoded = lru_cache(REMEMBERED // 4)(self._encode)

    def fragments(self, word: str) -> list[str]:
        """Cut a word wherever its two neighbouring bytes stand side by side in no token."""
        if self._joined.issuperset(zip(word, word[1:])):
            return [word]
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self._joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _encode(self, word: str) -> bytes:
        """The ids of a word in the byte alphabet."""
        *inner, last = self.fragments(word)
        tokens = [t for fragment in inner for t in self._inner.tokenize(fragment)] + self._end.tokenize(last)
        return array("i", [t.id for t in tokens]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = b"".join(self._encode(w) for w, _ in self._split(word))
        return ids

    def encode(self, text: str) -> bytes:
        parts = self._added_pattern.split(text) if self._added else [text]
        if len(parts) > 1:
            return b"".join(self._added.get(p) or self.encode(p) for p in parts if p)
        if BEYOND_LATIN.search(text):
            return b"".join(self._encoded(w) for w, _ in self._split(self._normalize(text)))
        return b"".join(map(self.__getitem__, self._pattern.findall(text.lower())))


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words it has met."""
    return WordEncoder(definition)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids array<int>)`` of every whole text, special tokens only where a text spells
    them out.  ``tokenizer`` comes from :func:`read_tokenizer`.  An empty text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def task(batches: Iterator) -> Iterator[dict[str, pa.Array]]:
        known = _encoder(shared.value)
        for ids, texts in batches:
            coded = [known.encode(t.decode()) for t in texts]
            ends = np.cumsum([0, *map(len, coded)]) // 4
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(coded))])
            yield {"doc_id": ids, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, task, f"doc_id {kind}, ids array<int>", id_col, text_col)


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded`` to a table with an ``ids`` column: the tokens joined by one space, which
    is what a vocabulary without a decoder of its own prescribes, special tokens included."""
    spec = json.loads(tokenizer)
    if spec.get("decoder"):
        raise ValueError("vocabularies with a decoder of their own are not supported")
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    names = coded.sparkSession.sparkContext.broadcast([tokens.get(i, "") for i in range(max(tokens) + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(names.value, pa.string())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            words = pa.ListArray.from_arrays(ids.offsets, table.take(ids.values))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.binary_join(words, " ")], names=[*batch.schema.names, "decoded"]
            )

    schema = coded.select("*", F.lit("").alias("decoded")).schema
    return coded.mapInArrow(run, schema)
