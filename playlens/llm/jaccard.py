"""Groups of documents whose sets of word n-grams overlap almost completely, exactly.

Sets are joined through index lists: rare n-grams come first in one order for the whole corpus,
and two sets above the threshold must share one of the first few.  Three relations between
sets save most comparisons, and none of them loses a link:

* A list is sorted by set size, so each set skips to the block of the list whose sizes allow a link.  Entries hold the
  n-gram's position in its set.  Two linked sets need to meet only in the list of the first n-gram that they share, and
  there all that they share comes from this position on, which bounds how much it can be.
* A bitmap bounds how far two sets differ, so most other pairs end without reading the sets.
* Sets that are linked share their answers: a first pass compares each set with the few that its
  lists show as most alike, and what a group has found holds for all of its members.  Only pairs between different groups
  are left for the second pass, so a large group of near copies never costs all its pairs.

What moves for the final comparison are compressed texts, which are far smaller than their sets of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.components import components
from playlens.llm.sketch import as_bytes, count_min
from playlens.llm.texts import SequenceHasher, map_texts, mix, word_hashes
from playlens.operators.topk import top_k
from playlens.session import scratch_path

SKETCH_BITS = 27
SMALL_WORDS, BITMAP_WORDS = 4, 16  # 64-bit words in the bitmaps of sets up to SMALL_SET shingles, and of larger ones
SMALL_SET = 1024
FINER = 4  # times as many words for the second pass, which has fewer sets and more pairs just below the threshold
LIST_BLOCK = 2000
MOST_ALIKE = 3
ROWS_AT_ONCE = 1000  # sets that a task holds before it hands them on


class Shingler:
    def __init__(self, n: int) -> None:
        self.n, self.hasher = n, SequenceHasher()

    def __call__(self, text: bytes) -> np.ndarray:
        """The sorted distinct hashes of the text's word n-grams, A-Z lower-cased; the whole text as
        one if it has fewer words; none without words."""
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        return np.unique(self.hasher.windows(self.hasher.prefix(word_hashes(words)), min(self.n, len(words))))


def _bitmap(shingles: np.ndarray, finer: int = 1) -> bytes:
    """For each bit, whether an odd number of shingles falls on it: two bitmaps differ in at most as
    many bits as their sets in shingles.  The parts of a large bitmap add up (by XOR) to the small one of the same set."""
    bits = 64 * finer * (SMALL_WORDS if len(shingles) <= SMALL_SET else BITMAP_WORDS)
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def shingle_sets(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str, sketch_bits: int) -> DataFrame:
    """``(doc_id, n_shingles, set, packed, first, bitmap, finer)``: ``set`` identifies the set of shingles, ``packed`` is the compressed
    text, and ``first`` holds the rarest shingles, of which two linked sets share at least one.  ``finer`` is a longer ``bitmap``.
    All are null for an empty set.

    The sketch only says which shingles are rare, in one order for the whole corpus.  Whether another set has them is counted
    exactly later, so that the work per document stays the same however many n-grams share a cell."""
    sketch = count_min(as_bytes(docs, text_col), lambda: Shingler(n), sketch_bits, rows=1, above_mean=True)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def task(batches: Iterator) -> Iterator[dict[str, pa.Array]]:
        shingler = Shingler(n)
        for ids, start, texts in ((ids, i, texts[i : i + ROWS_AT_ONCE]) for ids, texts in batches for i in range(0, len(texts), ROWS_AT_ONCE)):
            rows = []
            for text in texts:
                s = shingler(text)
                row = {"n_shingles": len(s), "set": None, "packed": None, "first": None, "bitmap": None, "finer": None}
                if len(s):
                    row["set"] = b"".join(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).tobytes() for k in (1, 2))
                    # A linked set lacks at most len(s) - ceil(share * len(s)) of these shingles.
                    n_first = len(s) - -(-percent * len(s) // 100) + 1
                    first = s[np.argsort(shared.value.level(s), kind="stable")[:n_first]]
                    row |= {"packed": zstandard.compress(text), "first": first.view(np.int64), "bitmap": _bitmap(s), "finer": _bitmap(s, FINER)}
                rows.append(row)
            kinds = {"n_shingles": pa.int64(), "set": pa.binary(), "packed": pa.binary(), "first": pa.list_(pa.int64())}
            kinds |= {"bitmap": pa.binary(), "finer": pa.binary()}
            yield {"doc_id": ids.slice(start, len(rows))} | {c: pa.array([r[c] for r in rows], k) for c, k in kinds.items()}

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, set binary, packed binary, first array<bigint>, bitmap binary, finer binary"
    return map_texts(docs, task, schema, id_col, text_col)


class _List:
    """One index list, or two blocks of one, sorted by set size."""

    def __init__(self, rows: pa.Table, percent: int) -> None:
        size = rows["n_shingles"].to_numpy()
        order = np.argsort(size, kind="stable")
        self.size, self.percent = size[order], percent
        self.sets = rows["set"].take(pa.array(order))
        self.group = np.unique(np.array(rows["group"].to_pylist(), object), return_inverse=True)[1][order]
        self.block = rows["block"].to_numpy()[order]
        self.place = rows["place"].to_numpy()[order].astype(np.int64)
        maps = [np.frombuffer(b.as_buffer(), np.uint64) for b in rows["bitmap"].take(pa.array(order))]
        # Sizes ascend, so from the first large set on, all have large bitmaps; with sets before it they meet in small ones.
        self.large = int(np.searchsorted(self.size, SMALL_SET, side="right"))
        words = min(map(len, maps))
        self.small_bits = np.stack([np.bitwise_xor.reduce(m.reshape(-1, words)) for m in maps])
        self.large_bits = np.stack(maps[self.large :]) if self.large < len(maps) else None

    def pairs(self, every: bool) -> Iterator[tuple[int, int, int]]:
        """Pairs of different groups that neither the bitmaps nor their positions rule out, with the number of bits in
        which they differ: all of them, or one for each set.  Of the lists in which two linked sets meet, the one of the
        first n-gram that they share has the pair for certain."""
        ends = np.searchsorted(self.size * self.percent, self.size * 100, side="right")
        two = self.block.min() != self.block.max()
        for i, end in enumerate(ends.tolist()):
            if end <= i + 1:
                continue
            rest = slice(i + 1, end)
            bits, at = (self.small_bits, 0) if i < self.large else (self.large_bits, self.large)
            differ = np.bitwise_count(bits[i + 1 - at : end - at] ^ bits[i - at]).sum(axis=1, dtype=np.int64)
            both = self.size[rest] + self.size[i]
            may = differ * (100 + self.percent) <= (100 - self.percent) * both
            after = np.minimum(self.size[rest] - self.place[rest], self.size[i] - self.place[i])
            may &= after * (100 + self.percent) >= self.percent * both
            may &= self.group[rest] != self.group[i]
            if two:  # pairs inside one block are found where that block is paired with itself
                may &= self.block[rest] != self.block[i]
            found = np.flatnonzero(may)
            if not every and len(found):
                found = found[np.argmin(differ[found])][None]
            for j in found.tolist():
                yield i, i + 1 + j, int(differ[j])


def _name(set_id: str = "set") -> Column:
    """A set's short name in the index lists."""
    return F.xxhash64(set_id)


def _shared_lists(sets: DataFrame) -> DataFrame:
    """``(token, n, place, name)``: the entries of all lists of ``n`` = 2 sets and more.

    Most n-grams are in one set only, so the n-grams alone are counted first, and then only the others' entries go on."""
    spark, path = sets.sparkSession, scratch_path(sets.sparkSession, "list-sizes")
    entries = sets.select(_name().alias("name"), F.posexplode("first").alias("place", "token"))
    entries.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").write.parquet(path)
    return entries.join(spark.read.parquet(path), "token")


def _described(lists: DataFrame, sets: DataFrame, bitmap: str = "bitmap") -> DataFrame:
    """Entries with what is known of their sets, in place of the sets' names; ``bitmap`` is the column to take as such.  Should two sets have one name, each gets the
    other's entries too, which only costs comparisons."""
    return lists.join(sets.select(_name().alias("name"), "set", "n_shingles", F.col(bitmap).alias("bitmap")), "name").drop("name")


def _between_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists in which different groups meet; a set that ``groups`` (set, found) lacks is a group of its own."""
    spark, path = lists.sparkSession, scratch_path(lists.sparkSession, "mixed-lists")
    group = F.coalesce("of", "name")
    of = groups.select(_name().alias("name"), _name("found").alias("of"))
    ends = lists.join(of, "name", "left").groupBy("token").agg(F.min(group).alias("low"), F.max(group).alias("high"))
    ends.where("low != high").select("token").write.parquet(path)
    return lists.join(spark.read.parquet(path), "token")


def _candidates(lists: DataFrame, percent: int, every: bool) -> DataFrame:
    """Distinct ``(a, b)`` from lists with columns token, n, place, n_shingles, set, group, bitmap.  A long list is cut into
    blocks, and each two blocks meet in a task of their own."""
    rows = lists.withColumn("blocks", F.ceil(F.col("n") / LIST_BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    rows = rows.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("token", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "place", "n_shingles", "set", "group", "bitmap")
    keys = ["token", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: pa.Table) -> pa.RecordBatch | None:
            if rows.num_rows < 2:
                return None
            entries = _List(rows, percent)
            pairs = list(entries.pairs(every))
            if not pairs:
                return None
            i, j, differ = zip(*pairs)
            a, b = (entries.sets.take(pa.array(x)).combine_chunks() for x in (i, j))
            return pa.RecordBatch.from_arrays([a, b, pa.array(differ, pa.int32())], names=["x", "y", "differ"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            key = np.stack([table[c].to_numpy() for c in keys])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], cuts):
                if b - a > 1 and (out := compare(table.slice(a, b - a))):
                    yield out
            rest = table.slice(cuts[-1] if len(cuts) else 0)
        if rest is not None and (out := compare(rest)):
            yield out

    found = rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "x binary, y binary, differ int")
    if not every:  # what is left out here is compared in the second pass, unless its groups have met by then
        found = top_k(found.distinct(), ["x"], [F.col("differ"), F.col("y")], MOST_ALIKE)
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets overlap enough, by comparing the whole sets, made again from their texts.  Pairs and the sets that
    they name are written first: Spark then knows how many there are, and where they are few, only their texts move."""
    spark, path = sets.sparkSession, scratch_path(sets.sparkSession, "pairs")
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().write.parquet(f"{path}/named")
    named = spark.read.parquet(f"{path}/named")
    sets = sets.select("set", "packed").join(named, "set", "left_semi").dropDuplicates(["set"])
    left, right = (sets.select(F.col("set").alias(c), F.col("packed").alias(s)) for c, s in (("a", "of_a"), ("b", "of_b")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(n)
        recent = lru_cache(maxsize=64)(lambda packed: shingler(zstandard.decompress(packed)))
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = recent(x), recent(y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    return joined.mapInArrow(check, "a binary, b binary")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row.  Two documents are linked when their sets of word
    ``n``-grams have a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the smallest id
    that links lead to.  Documents without words are linked with nothing and keep their own id.

    ``sketch_bits``: the corpus' n-grams are counted in 2 ** bits cells, to tell common ones from rare ones.  With far fewer
    cells than n-grams, only those well above the mean of a cell stand out, and the index lists get longer.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "similar")
    shingle_sets(docs, n, percent, id_col, text_col, sketch_bits).write.parquet(f"{base}/sets")
    written = spark.read.parquet(f"{base}/sets")

    whole = written.where("set is not null")  # equal sets once for each document; they stay where they are until a pair needs them
    whole.drop("doc_id", "packed").dropDuplicates(["set"]).write.parquet(f"{base}/distinct")
    sets = spark.read.parquet(f"{base}/distinct")
    _shared_lists(sets).write.parquet(f"{base}/lists")
    lists = spark.read.parquet(f"{base}/lists")

    _linked(_candidates(_described(lists, sets).withColumn("group", F.col("set")), percent, False), whole, n, percent).write.parquet(f"{base}/first")
    first = spark.read.parquet(f"{base}/first")
    components(first).write.parquet(f"{base}/groups")
    groups = spark.read.parquet(f"{base}/groups").select(F.col("node").alias("set"), F.col("component").alias("found"))
    mixed = _described(_between_groups(lists, groups), sets, "finer").join(groups, "set", "left").withColumn("group", F.coalesce("found", "set"))
    _linked(_candidates(mixed, percent, True), whole, n, percent).write.parquet(f"{base}/second")

    components(first.union(spark.read.parquet(f"{base}/second"))).write.parquet(f"{base}/components")
    found = spark.read.parquet(f"{base}/components").select(F.col("node").alias("set"), "component")
    by_set = written.select("doc_id", "n_shingles", "set").join(found, "set", "left").withColumn("class", F.coalesce("component", "set"))
    by_set.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("members")).where("members > 1").drop("members").write.parquet(f"{base}/smallest")
    smallest = spark.read.parquet(f"{base}/smallest")
    return by_set.join(smallest, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
