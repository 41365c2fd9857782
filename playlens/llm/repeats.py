"""Removing passages that occur more than once, anywhere in the corpus.

A window is a run of ``window`` consecutive words.  Few windows of a corpus repeat, so a first
pass over the texts fills a count-min sketch, which can only overestimate.  A second pass sends
only the windows that the sketch takes for repeated to an exact count, and a third removes the
words that repeated windows cover.  No repeated window is lost, and windows that are
alone in the corpus hardly ever leave their task.

The sketch does not count each window by itself: it counts places.  Of the word sequences half as long inside a
window, the one with the smallest hash stands for it.  Equal windows have equal such sequences at
different places, so a repeated window's sequence counts at least two; neighbouring windows
mostly share their place, so there are about a tenth as many places as windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.sketch import CountMin, as_bytes, count_min
from playlens.llm.texts import SequenceHasher, map_texts, mix, word_hashes

SKETCH_BITS = 26
ROWS_AT_ONCE = 100_000  # suspected windows that a task holds before it hands them on


class Windows:
    """The windows of one text: their hashes, and the sequences that stand for them."""

    def __init__(self, size: int) -> None:
        self.size, self.part = size, max(1, size // 2 + 1)
        self.hasher = SequenceHasher()

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window its hash, its sequence's hash and that sequence's place."""
        if len(words) < self.size:
            none = np.zeros(0, np.uint64)
            return none, none, none.astype(np.int64)
        prefix = self.hasher.prefix(word_hashes(words))
        least = self.hasher.windows(prefix, self.part)
        place = np.arange(len(least))
        span, want = 1, self.size - self.part + 1
        while span < want:  # leftmost smallest over spans of growing length
            step = min(span, want - span)
            later = least[step:] < least[:-step]
            place = np.where(later, place[step:], place[:-step])
            least = np.where(later, least[step:], least[:-step])
            span += step
        # The smallest of many hashes is a small number; mixed again, they spread over the whole sketch.
        return self.hasher.windows(prefix, self.size), mix(least), place

    def places(self, text: bytes) -> np.ndarray:
        """The hash of each sequence that stands for a window, once per place."""
        _, least, place = self(text.split())
        return least[np.flatnonzero(np.diff(place, prepend=-1))]


def suspected_windows(docs: DataFrame, sketch, size: int, id_col: str, text_col: str) -> DataFrame:
    """``(key, at, window, part)`` of every window that the sketch takes for repeated.  ``part`` is half
    of the hash of the sequence that stands for the window: with it, no two different windows are taken for one."""

    def rows(ids: pa.Array, found: list[tuple[np.ndarray, ...]]) -> dict[str, pa.Array]:
        row, at, window, least = (np.concatenate(x) for x in zip(*found))
        part = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return {"key": ids.take(pa.array(row)), "at": pa.array(at, pa.int32()), "window": pa.array(window.view(np.int64)), "part": pa.array(part)}

    def task(batches: Iterator) -> Iterator[dict[str, pa.Array]]:
        windows = Windows(size)
        for ids, texts in batches:
            found, n = [], 0
            for row, text in enumerate(texts):
                window, least, _ = windows(text.split())
                at = np.flatnonzero(sketch.value.level(least) > 0)
                found.append((np.full(len(at), row), at, window[at], least[at]))
                n += len(at)
                if n > ROWS_AT_ONCE:
                    yield rows(ids, found)
                    found, n = [], 0
            if n:
                yield rows(ids, found)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, task, f"key {kind}, at int, window bigint, part int", id_col, text_col)


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` of every row: its words between white space (space, tab to carriage
    return), joined by one space, without those covered by a window that starts anywhere else too.

    All copies of a repeated passage go.  Windows are judged on the given texts, not on what is left.
    Shorter texts than a window stay whole.  Rows with equal ids are separate documents.
    """
    spark = docs.sparkSession
    if not 2 <= window:
        raise ValueError("a window has at least two words")
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col).cast("string"), text).alias("key"), text.alias("text"))
    sketch: CountMin = count_min(as_bytes(docs, text_col), lambda: Windows(window).places, sketch_bits)
    shared = spark.sparkContext.broadcast(sketch)

    # A window that was suspected and yet is alone is found by its count; its place comes with it.
    counts = suspected_windows(keyed, shared, window, "key", "text").groupBy("window", "part").agg(
        F.count(F.lit(1)).alias("n"), F.first("key").alias("key"), F.first("at").alias("at")
    )
    cleared = counts.where("n = 1").groupBy("key").agg(F.collect_list("at").alias("cleared"))
    # Cleared windows grow with the corpus: merged by key at every size, never sent to all executors.
    joined = keyed.join(cleared.hint("merge"), "key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(window)
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, alone in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = text.split()
                _, least, _ = windows(words)
                repeated = shared.value.level(least) > 0
                if alone.is_valid:
                    repeated[alone.values.to_numpy()] = False
                edges = np.zeros(len(words) + 1, np.int32)
                starts = np.flatnonzero(repeated)
                edges[starts] += 1
                edges[starts + window] -= 1
                kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                texts.append(b" ".join(words if len(kept) == len(words) else [words[i] for i in kept]))
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.select("doc_id", F.col("text").cast("binary"), "cleared").mapInArrow(run, f"doc_id {kind}, text string, n_words bigint, n_removed bigint")
