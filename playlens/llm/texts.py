"""Reading whole texts in Arrow batches, and 64-bit hashes of words and word sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An odd multiplier and its inverse modulo 2**64: hashes of word sequences are sums of word
# hashes times powers of it, so any window follows from two prefix sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def map_texts(
    docs: DataFrame,
    task: Callable[[Iterator[tuple[pa.Array, list[bytes]]]], Iterator[dict[str, pa.Array]]],
    schema: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Run ``task`` once per partition over (ids, UTF-8 texts) of each Arrow batch; it yields
    the columns of ``schema``.  A null text arrives as ``b""``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task((b.column(0), b.column(1).to_pylist()) for b in batches):
            yield pa.RecordBatch.from_pydict(columns)

    texts = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), texts.alias("text")).mapInArrow(run, schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class SequenceHasher:
    """Hashes of all runs of n consecutive words; equal runs have equal hashes wherever they
    stand.  Tables of powers grow to the longest text seen."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def prefix(self, hashes: np.ndarray) -> np.ndarray:
        if len(hashes) >= len(self._powers):
            size = 1 << (len(hashes) + 1).bit_length()
            self._powers, self._inverses = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]))
                for x in (BASE, INVERSE)
            )
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._powers[: len(hashes)])])

    def windows(self, prefix: np.ndarray, n: int) -> np.ndarray:
        """One hash per start of a run of ``n`` words; none when there are fewer words."""
        if len(prefix) <= n:
            return np.zeros(0, np.uint64)
        return mix((prefix[n:] - prefix[:-n]) * self._inverses[: len(prefix) - n])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (one-to-one on 64-bit numbers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
