"""Collocations: phrases whose words stand together more often than apart, from exact counts.

Texts are read once, in chunks of bounded size, and written as numbers that are local to their chunk.  The
chunks' word lists are joined with the corpus' frequent words, and each chunk gets back the numbers of
its own ones, so no task ever holds the vocabulary.

Phrases are counted in counting quotient filters.  The packed word numbers of a phrase are permuted without loss
over just as many bits as they have; the upper bits (the quotient) name a place in a sorted table and are not stored, the lower
ones (the remainder) are stored in full.  So a counter takes a few bytes and two phrases never share one.  Each chunk
cuts its sorted filter into ranges, and the filters of one range are merged by adding equal entries.
Longer phrases are counted only where all pairs of neighbouring words are frequent, which the merged ranges tell each chunk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.texts import mix
from playlens.operators.prefix import dense_index
from playlens.operators.topk import top_k
from playlens.session import scratch_path

WORDS_PER_CHUNK = 2_000_000
ENTRIES_PER_RANGE = 2_000_000
BREAK = b"\xff"  # in no UTF-8 text
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
ODD = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _unpacked(data: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), size * 4, "zstd"), np.uint32)


def permute(x: np.ndarray, bits: int) -> np.ndarray:
    """A one-to-one map of the numbers below 2 ** bits (an even number of bits) that spreads them evenly."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64(bits // 2)
    for odd in ODD:
        x = (x * np.uint64(odd)) & mask
        x = x ^ (x >> half)
    return x


def restore(x: np.ndarray, bits: int) -> np.ndarray:
    """The inverse of :func:`permute`."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64(bits // 2)
    for odd in reversed(ODD):
        x = x ^ (x >> half)
        x = (x * np.uint64(pow(odd, -1, 1 << 64))) & mask
    return x


class Filter:
    """Counters of phrases sorted by ``key``, the permuted first two words; ``rest`` packs the words after them."""

    def __init__(self, key: np.ndarray, rest: np.ndarray, n: np.ndarray) -> None:
        self.key, self.rest, self.n = key, rest, n

    @classmethod
    def of(cls, key: np.ndarray, rest: np.ndarray, n: np.ndarray | None = None) -> Filter:
        """Add up equal entries."""
        order = np.lexsort((rest, key)) if rest.any() else np.argsort(key)
        key, rest = key[order], rest[order]
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (rest[1:] != rest[:-1])
        at = np.flatnonzero(first)
        total = np.diff(np.append(at, len(key))) if n is None else np.add.reduceat(n[order], at) if len(at) else n
        return cls(key[at], rest[at], total)

    def ranges(self, bits: int, range_bits: int) -> Iterator[dict]:
        """The filter in ranges of its keys, without the quotients: they follow from how many entries each has."""
        below = bits - range_bits
        ends = np.searchsorted(self.key >> np.uint64(below), np.arange(1 << range_bits, dtype=np.uint64), side="right")
        for number, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
            if a == b:
                continue
            quotient_bits = min(below, (b - a).bit_length())
            low = below - quotient_bits
            key = self.key[a:b] & np.uint64((1 << below) - 1)
            runs = np.bincount((key >> np.uint64(low)).astype(np.int64), minlength=1 << quotient_bits)
            yield {
                "range": number,
                "low": low,
                "runs": runs.astype(np.uint32).tobytes(),
                "remainders": _trimmed(key & np.uint64((1 << low) - 1), low),
                "rest": _trimmed(self.rest[a:b], bits) if self.rest[a:b].any() else b"",
                "counts": self.n[a:b].astype(np.uint32).tobytes(),
            }

    @classmethod
    def read(cls, row: dict, bits: int, range_bits: int) -> Filter:
        runs, n = np.frombuffer(row["runs"], np.uint32), np.frombuffer(row["counts"], np.uint32).astype(np.int64)
        quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
        above = np.uint64(row["range"] << (bits - range_bits))
        rest = _widened(row["rest"], len(n), bits) if row["rest"] else np.zeros(len(n), np.uint64)
        return cls(above + (quotient << np.uint64(row["low"])) + _widened(row["remainders"], len(n), row["low"]), rest, n)


def _trimmed(x: np.ndarray, bits: int) -> bytes:
    return x.view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _widened(data: bytes, n: int, bits: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, : -(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(n, -(-bits // 8))
    return out.view(np.uint64).ravel()


def chunks(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """Texts as numbers: a row (chunk, lang, size, ids) for each chunk of one language, and a row (chunk, lang, word, local, n) for each
    of its words, with its number in the chunk and how often it occurs there.  0 ends a piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        numbers: dict[str, defaultdict[bytes, int]] = {}
        ids: dict[str, list[np.ndarray]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, of in numbers.items():
                chunk, whole = next(number), np.concatenate(ids[lang])
                words = pa.array([w for w in of if w != BREAK], pa.binary()).cast(pa.string())
                n = np.bincount(whole, minlength=len(of))[1:]
                rows = {
                    "chunk": [chunk] * (len(words) + 1),
                    "lang": [lang] * (len(words) + 1),
                    "size": pa.array([len(whole)] + [None] * len(words), pa.int32()),
                    "ids": pa.array([_packed(whole)] + [None] * len(words), pa.binary()),
                    "word": pa.concat_arrays([pa.nulls(1, pa.string()), words]),
                    "local": pa.array([None, *range(1, len(of))], pa.int32()),
                    "n": pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(n, pa.int64())]),
                }
                yield pa.RecordBatch.from_pydict(rows)
            numbers.clear()
            ids.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.lower().translate(PIECE_ENDS).replace(b"\n", b" \xff ").split()
                words.append(BREAK)
                if lang not in numbers:
                    numbers[lang] = defaultdict(count(1).__next__, {BREAK: 0})
                    ids[lang] = []
                ids[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= WORDS_PER_CHUNK:
                    yield from flush()
                    size = 0
        yield from flush()

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "chunk bigint, lang string, size int, ids binary, word string, local int, n bigint")


FILTERS = "chunk bigint, size int, ids binary, range int, low int, runs binary, remainders binary, rest binary, counts binary"


def _rows(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    columns = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in columns})


def _pairs(ids: np.ndarray, half: int) -> np.ndarray:
    return (ids[:-1].astype(np.uint64) << np.uint64(half)) | ids[1:]


def _count_pairs(texts: DataFrame, names: DataFrame, half: int, range_bits: int) -> DataFrame:
    """Give each chunk the corpus' numbers of its frequent words (0 for all others) and count its pairs of words."""

    def run(chunk: pa.Table, names: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return _rows([], FILTERS)
        local = _unpacked(chunk["ids"][0], chunk["size"][0].as_py())
        of = np.zeros(int(local.max()) + 1, np.uint32)
        of[names["local"].to_numpy()] = names["id"].to_numpy()
        ids = of[local]
        pairs = _pairs(ids, half)[(ids[:-1] > 0) & (ids[1:] > 0)]
        found = Filter.of(permute(pairs, 2 * half), np.zeros(len(pairs), np.uint64))
        number = chunk["chunk"][0].as_py()
        return _rows([{"chunk": number, "size": len(ids), "ids": _packed(ids)}] + [{"chunk": number} | r for r in found.ranges(2 * half, range_bits)], FILTERS)

    return texts.groupBy("chunk").cogroup(names.groupBy("in_chunk")).applyInArrow(run, FILTERS)


def _count_longer(texts: DataFrame, frequent: DataFrame, half: int, range_bits: int) -> DataFrame:
    """Count the phrases of three and four words whose pairs are all frequent."""

    def run(chunk: pa.Table, frequent: pa.Table) -> pa.Table:
        if not chunk.num_rows or not frequent.num_rows:
            return _rows([], FILTERS)
        ids = _unpacked(chunk["ids"][0], chunk["size"][0].as_py())
        known = np.sort(np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in frequent["keys"]]))
        pairs = _pairs(ids, half)
        key = permute(pairs, 2 * half)
        often = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
        often &= (ids[:-1] > 0) & (ids[1:] > 0)
        three = np.flatnonzero(often[:-1] & often[1:])
        four = three[np.isin(three + 1, three, assume_unique=True)]
        first = pairs[np.concatenate([three, four])]
        rest = np.concatenate([ids[three + 2].astype(np.uint64) << np.uint64(half), pairs[four + 2]])
        found = Filter.of(_keys(first, rest, half), rest)
        return _rows([{"chunk": chunk["chunk"][0].as_py()} | r for r in found.ranges(2 * half, range_bits)], FILTERS)

    return texts.groupBy("chunk").cogroup(frequent.groupBy("chunk")).applyInArrow(run, FILTERS)


def _keys(first: np.ndarray, rest: np.ndarray, half: int) -> np.ndarray:
    return permute(first ^ (mix(rest) & np.uint64((1 << 2 * half) - 1)), 2 * half)


MERGED = "chunk bigint, keys binary, ids array<int>, n bigint"


def _merge(filters: DataFrame, half: int, range_bits: int, least: int, tell: bool) -> DataFrame:
    """The frequent phrases of each range of filters as rows (ids, n), and with ``tell`` rows (chunk, keys): which
    of them each chunk has."""

    def run(rows: pa.Table) -> pa.Table:
        parts = [Filter.read(r, 2 * half, range_bits) for r in rows.to_pylist()]
        whole = Filter.of(*(np.concatenate([getattr(p, c) for p in parts]) for c in ("key", "rest", "n")))
        often = whole.n >= least
        key, rest = whole.key[often], whole.rest[often]
        first = restore(key, 2 * half) ^ (mix(rest) & np.uint64((1 << 2 * half) - 1))
        low, word = np.uint64((1 << half) - 1), np.uint64(half)
        ids = np.stack([first >> word, first & low, rest >> word, rest & low], axis=1)
        out = [{"ids": [i for i in r if i], "n": n} for r, n in zip(ids.tolist(), whole.n[often].tolist())]
        for chunk, part in zip(rows["chunk"].to_pylist(), parts if tell else []):
            own = part.key[np.isin(part.key, key, assume_unique=True)]
            if len(own):
                out.append({"chunk": chunk, "keys": own.tobytes()})
        return _rows(out, MERGED)

    return filters.where("range is not null").groupBy("range").applyInArrow(run, MERGED)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def phrase_counts(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: ``(lang, word, id, n)`` of the words that occur ``least`` times or more in their language, ``(ids, n)`` of
    such phrases of one to four words, as arrays of word ids, and ``(lang, n)`` with all word occurrences."""
    spark = docs.sparkSession
    base = scratch_path(spark, "phrases")
    texts = _written(chunks(docs, lang_col, text_col), f"{base}/chunks")
    lists = texts.where("word is not null")
    totals = texts.groupBy("lang").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    counted = lists.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = dense_index(_written(counted, f"{base}/frequent"), "lang", "word", "id")
    words = _written(words.withColumn("id", (F.col("id") + 1).cast("int")), f"{base}/words")

    largest, size = words.agg(F.max("id")).first()[0] or 1, texts.agg(F.sum("size")).first()[0] or 1
    half = largest.bit_length()
    range_bits = min(2 * half, (size // ENTRIES_PER_RANGE).bit_length())
    names = lists.join(words.select("lang", "word", "id"), ["lang", "word"]).select(F.col("chunk").alias("in_chunk"), "local", "id")
    coded = _written(_count_pairs(texts.where("ids is not null").select("chunk", "size", "ids"), names, half, range_bits), f"{base}/coded")
    pairs = _written(_merge(coded, half, range_bits, least, True), f"{base}/pairs")
    longer = _count_longer(coded.where("ids is not null").select("chunk", "size", "ids"), pairs.where("keys is not null").select("chunk", "keys"), half, range_bits)
    longer = _written(_merge(longer, half, range_bits, least, False), f"{base}/longer")
    one = words.select(F.array("id").alias("ids"), "n")
    return words, one.union(pairs.where("ids is not null").select("ids", "n")).union(longer.select("ids", "n")), totals


def _part(start: Column, size: Column) -> Column:
    return F.slice("ids", start, size)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two to four words of each language.

    A phrase lies within one piece of text between punctuation marks or line ends; A-Z are lower-cased, and
    words end at spaces and tabs.  ``a`` counts the phrase, ``n`` all words of the language.  Cut after any of its
    words, a phrase has a first part that occurs ``l`` times and a rest that occurs ``r`` times; ``score`` is two million times
    a / (l + r), rounded down, for the cut where that is lowest.  Phrases below ``least`` occurrences are left out, and so are
    those that lie inside a longer phrase in ``covered`` percent of their occurrences or more.  Ties go by higher ``a``, then by phrase.
    A null language counts as ``und``, a null text as empty; repeated rows count each time.
    """
    words, grams, totals = phrase_counts(docs, least, lang_col, text_col)
    phrases = grams.where("size(ids) > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(ids) - 1)")))
    cuts = cuts.withColumn("left", _part(F.lit(1), F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.size("ids") - F.col("k")))
    cuts = cuts.join(grams.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left").join(grams.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), m -> transform(sequence(1, size(ids) - m + 1), i -> slice(ids, i, m))))")
    around = phrases.where("size(ids) > 2").select(F.explode(inner).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    free = scored.join(around, "ids", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    named = free.select("ids", "a", "cut", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    texts = named.groupBy("ids", "a", "cut").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    texts = texts.withColumn("phrase", F.array_join("words.word", " ")).withColumn("score", F.col("cut.score"))
    best = top_k(texts, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "score")
