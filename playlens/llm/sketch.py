"""A count-min sketch of 64-bit hashes over a whole corpus, merged from its partitions' sketches.

Every hash falls into one cell of each row of cells, and a cell counts what falls into it, so the
smallest of a hash's counts is never below the true count.  Counts are kept as
powers of two (0 to 15), four bits a cell, which is all that callers compare.  The sketch has a
fixed size, given as a parameter, however large the corpus: a corpus with far more hashes than cells
gets looser estimates and never too low ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16
CELLS_AT_ONCE = 1_000_000  # that a task holds before it hands them on; sorting them takes about four times their memory


def _cells(hashes: np.ndarray, bits: int, rows: int) -> np.ndarray:
    """The cell of each hash in each row, rows side by side in one range of cell numbers."""
    out = [hashes >> np.uint64(64 - bits)]
    for row in range(1, rows):
        hashes = hashes * np.uint64(0xD1342543DE82EF95) + np.uint64(row)
        out.append((hashes >> np.uint64(64 - bits)) + np.uint64(row << bits))
    return np.stack(out)


class CountMin:
    """``blocks``: numbers and compressed levels of the blocks in use.  They are unpacked where levels are first asked for, so
    that a sketch that is only passed on stays small."""

    def __init__(self, blocks: list[tuple[int, bytes]], bits: int, rows: int) -> None:
        self.blocks, self.bits, self.rows = blocks, bits, rows

    @cached_property
    def levels(self) -> np.ndarray:
        levels = np.zeros(self.rows << (self.bits - 1), np.uint8)
        half = 1 << (BLOCK_BITS - 1)
        for block, cells in self.blocks:
            levels[block * half : (block + 1) * half] = np.frombuffer(zstandard.decompress(cells), np.uint8)
        return levels

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """An upper bound of log2 of each hash's count, rounded down: 0 means at most once."""
        cells = _cells(hashes, self.bits, self.rows)
        both = self.levels[(cells >> np.uint64(1)).astype(np.int64)]
        return np.where(cells & np.uint64(1), both >> 4, both & 15).min(axis=0)


def count_min(
    texts: DataFrame,
    hashes_of: Callable[[], Callable[[bytes], np.ndarray]],
    bits: int,
    rows: int = 2,
    above_mean: bool = False,
) -> CountMin:
    """Count the hashes that ``hashes_of()`` gives for each row of ``texts`` (one binary column).

    Each partition counts into blocks of cells and sends its non-empty blocks; partitions that each
    own some blocks add them up.  What reaches the Spark driver is the finished sketch, compressed: at most half a
    byte for each of its rows * 2 ** bits cells, and far less where most cells are equal.

    With ``above_mean``, a cell's level says by how much it exceeds the mean of the cells around it (once that is above 1).  This
    ranks hashes from rare to common on corpora of any size, but no longer bounds their counts.
    """
    n_blocks = rows << (bits - BLOCK_BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = hashes_of()
        pending, size = [], 0

        def flush() -> pa.RecordBatch:
            cells = np.sort(np.concatenate(pending))
            ends = np.searchsorted(cells, np.arange(n_blocks + 1, dtype=np.uint64) << np.uint64(BLOCK_BITS))
            inner = (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint16)
            used = np.flatnonzero(np.diff(ends))
            return pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([inner[ends[b] : ends[b + 1]].tobytes() for b in used], pa.binary())], names=["block", "cells"]
            )

        for batch in batches:
            for text in batch.column(0):  # one by one, since a second copy of a whole batch of texts is large
                cells = _cells(hashes(text.as_py()), bits, rows).ravel()
                pending.append(cells)
                size += len(cells)
                if size > CELLS_AT_ONCE:
                    yield flush()
                    pending, size = [], 0
        if size:
            yield flush()

    def finished(block: int, total: np.ndarray) -> pa.RecordBatch:
        usual = max(1.0, total.mean()) if above_mean else 1.0
        level = np.minimum(np.frexp(np.maximum(total / usual, 1))[1] - 1, 15).astype(np.uint8)
        packed = zstandard.compress((level[::2] | level[1::2] << 4).tobytes())
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([packed], pa.binary())], names=["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(0, np.int64)  # rows come in order of blocks, so one block is held at a time
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if block != current:
                    if current is not None:
                        yield finished(current, total)
                    current, total = block, np.zeros(1 << BLOCK_BITS, np.int64)
                total += np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=1 << BLOCK_BITS)
        if current is not None:
            yield finished(current, total)

    schema = "block int, cells binary"
    merged = texts.mapInArrow(sketch, schema).repartition("block").sortWithinPartitions("block").mapInArrow(merge, schema)
    return CountMin([(row.block, bytes(row.cells)) for row in merged.collect()], bits, rows)


def as_bytes(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
