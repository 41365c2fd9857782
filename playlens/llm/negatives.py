"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers, added up from tables instead of multiplied.  For every eight
dimensions, a table holds the sum of an anchor's components over each of the 256 subsets of them.  A
candidate's components are cut into bit planes, and eight bits of a plane are one byte: the subset to look up.
Doubling the sum from plane to plane gives the full score.

Anchors are taken in blocks of bounded size, and each block meets all rows where they lie: rows never move, and
a task hands on only the best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.topk import top_k
from playlens.session import scratch_path
from playlens.sources.tables import spread

ANCHORS_PER_BLOCK = 32_768
ANCHORS_AT_ONCE = 1024  # so many share one set of tables
ROWS_AT_ONCE = 512
SCALE = 256
LARGEST = 1 << 17
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
NONE = np.iinfo(np.int64).min


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """``floor(256 * x)`` of each component, one row per vector; shorter vectors end in zeros, and so do all up
    to a multiple of eight."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    out = np.zeros((len(sizes), -(-int(sizes.max(initial=0)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


class Tables:
    """Subset sums of some anchors' components."""

    def __init__(self, anchors: np.ndarray, largest: int) -> None:
        groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
        # Every partial sum lies within the size of a vector times the largest components.
        small = 4 * anchors.shape[1] * int(np.abs(anchors).max(initial=1)) * largest < 1 << 31
        self.kind = np.int32 if small else np.int64
        self.sums = np.matmul(SUBSETS, groups).astype(self.kind)
        self.totals = anchors.sum(axis=1)

    def scores(self, low: int, planes: list[np.ndarray]) -> np.ndarray:
        """Inner products, one row per anchor, with rows given as bit planes above their lowest component."""
        total = np.zeros((len(planes[0]), len(self.totals)), self.kind)
        for plane in reversed(planes):
            total <<= 1
            for sums, subset in zip(self.sums, plane.T):
                total += sums[subset]
        return np.ascontiguousarray(total.T) + low * self.totals[:, None]


def bit_planes(vectors: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """The lowest component, and for each bit of what lies above it the bits of all components, eight to a byte."""
    low = int(vectors.min(initial=0))
    above = vectors - low
    bits = max(1, int(above.max(initial=0)).bit_length())
    return low, [np.packbits(((above >> b) & 1).astype(np.uint8), axis=1) for b in range(bits)]


class Best:
    """The first ``k`` rows of each slot, by score and then by smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.new, self.size = k, [], 0
        self.kept = np.zeros((3, 0), np.int64)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the best of ``scores`` (one row per slot, one column per id, ids ascending; changed in place)."""
        rows = np.arange(len(slots))
        for _ in range(min(self.k, len(ids))):
            at = scores.argmax(axis=1)  # the first of equal scores has the smallest id
            value = scores[rows, at]
            use = value > NONE
            if not use.any():
                break
            self.new.append(np.stack([slots[use], value[use], ids[at[use]]]))
            self.size += int(use.sum())
            scores[rows, at] = NONE
        if self.size > 2_000_000:
            self.merge()

    def merge(self) -> np.ndarray:
        rows = np.concatenate([self.kept, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        self.kept, self.new, self.size = rows[:, np.arange(rows.shape[1]) - first < self.k], [], 0
        return self.kept


def _search(rows: DataFrame, anchors: dict[str, np.ndarray], limits: tuple[np.ndarray, np.ndarray] | None, k: int) -> DataFrame:
    """``(slot, score, id, rank)``: the first ``k`` rows of each slot.  Without ``limits`` a slot is an anchor, and its rows are the others of
    its label.  With ``limits``, the lowest and highest score for each anchor and positive, a slot is such a
    pair, and its rows are those of other labels within them."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, limits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, limits = shared.value
        best = Best(k)

        def compare(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, of: np.ndarray) -> None:
            width = max(vectors.shape[1], anchors["vectors"].shape[1])
            vectors = _widened(vectors, width)
            largest = int(np.abs(vectors).max(initial=1))
            for a in (of[i : i + ANCHORS_AT_ONCE] for i in range(0, len(of), ANCHORS_AT_ONCE)):
                tables = Tables(_widened(anchors["vectors"][a], width), largest)
                for r in (slice(i, i + ROWS_AT_ONCE) for i in range(0, len(ids), ROWS_AT_ONCE)):
                    scores = tables.scores(*bit_planes(vectors[r]))
                    if limits is None:
                        scores[anchors["ids"][a][:, None] == ids[r]] = NONE
                        best.add(a, scores, ids[r])
                        continue
                    scores[anchors["labels"][a][:, None] == labels[r]] = NONE
                    low, high = (x[a] for x in limits)
                    for j in range(low.shape[1]):
                        within = (scores >= low[:, j, None]) & (scores <= high[:, j, None])
                        some = np.flatnonzero(within.any(axis=1))
                        best.add(a[some] * low.shape[1] + j, np.where(within[some], scores[some], NONE), ids[r])

        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), whole_numbers(batch.column(2))
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], vectors[order]
            if limits is not None:
                compare(ids, labels, vectors, np.arange(len(anchors["ids"])))
                continue
            for label in np.intersect1d(labels, anchors["labels"]):
                own = labels == label
                compare(ids[own], labels[own], vectors[own], np.flatnonzero(anchors["labels"] == label))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.merge()], names=["slot", "score", "id"])

    found = rows.mapInArrow(run, "slot bigint, score bigint, id bigint")
    return top_k(found, ["slot"], [F.desc("score"), F.col("id")], k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components count as ``floor(256 * x)``.  An anchor's positives are the other rows of its label with the highest
    inner products, and for each of them the negatives are the rows of other labels whose score lies
    within ``percent`` of the positive's.  Equal scores go by smaller id.  A pair without negatives has no row.

    Rows with a null id, label or vector, or with a component that is null, not finite or beyond +-131,072 take no part.
    Shorter vectors count as ending in zeros.  Rows that share an anchor's id are never its positives;
    anchors equal in id, label and vector count once, any other repeated row as often as it occurs.
    """
    spark = rows.sparkSession
    fits = lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))  # false for NaN, which is above every number
    used = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", fits))
    queries = used.where("anchor").select("id", "label", "vector").distinct()
    path = scratch_path(spark, "anchors")
    block = F.pmod(F.xxhash64("id", "label", "vector"), F.lit(max(1, -(-2 * queries.count() // ANCHORS_PER_BLOCK))))
    queries.withColumn("block", block).write.parquet(path)
    queries = spark.read.parquet(path)
    candidates = spread(used.select("id", "label", "vector"))

    out = scratch_path(spark, "negatives")
    kinds = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], kinds).write.parquet(out)
    for (number,) in queries.select("block").distinct().orderBy("block").collect():
        table = queries.where(F.col("block") == number).select("id", "label", "vector").orderBy("label", "id").toArrow()
        vectors = whole_numbers(table["vector"].combine_chunks())
        anchors = {"ids": table["id"].to_numpy(), "labels": table["label"].to_numpy(), "vectors": vectors}
        best = _search(candidates, anchors, None, positives).toArrow()
        slot, rank, score = (best[c].to_numpy() for c in ("slot", "rank", "score"))
        low, high = np.ones((len(vectors), positives), np.int64), np.zeros((len(vectors), positives), np.int64)
        low[slot, rank - 1], high[slot, rank - 1] = -(-percent[0] * score // 100), percent[1] * score // 100
        pairs = pa.table({"slot": slot * positives + rank - 1, "anchor_id": anchors["ids"][slot], "positive_id": best["id"], "positive_score": score})
        found = _search(candidates, anchors, (low, high), negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        named = found.join(spark.createDataFrame(pairs), "slot")
        named.select(*(c.split()[0] for c in kinds.split(", "))).write.mode("append").parquet(out)
    return spark.read.schema(kinds).parquet(out)
