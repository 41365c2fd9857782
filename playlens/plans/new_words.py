"""Strings of Han characters that behave like words, to extend the segmentation dictionary.

A word is frequent, its parts stand together far more often than by chance (cohesion), and many different characters stand
before and after it (freedom).  The first two follow from counts of strings of up to four characters.  They come from one row per
place in the texts: the longest such string that starts there, whose beginnings are all the others.  Rows move once, to the task
of their first two characters, which then counts all strings that begin with those.  Few strings are left by then, so what stands beside
them is looked up in the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import HAN, lexicon_words, normalize_text
from playlens.session import scratch_path


def _part(text: str, start: int | Column, length: Column) -> Column:
    return F.substring(F.col(text), F.lit(start) if isinstance(start, int) else start, length)


def han_strings(texts: DataFrame, longest: int, text: str = "content", least: int = 1) -> DataFrame:
    """``(s, n)``: how often each string of up to ``longest`` consecutive Han characters occurs, overlaps included, if at least ``least`` times."""
    spark, path = texts.sparkSession, scratch_path(texts.sparkSession, "han-strings")
    ahead = F.regexp_extract_all(normalize_text(text), F.lit(f"(?=({HAN}{{1,{longest}}}))"), F.lit(1))
    pair = _part("from", 1, F.lit(2))
    places = texts.select(F.explode(ahead).alias("from")).repartition(pair)
    counted = places.withColumn("pair", pair).groupBy("pair", "from").count()
    starts = F.explode(F.transform(F.sequence(F.lit(1), F.length("from")), lambda k: _part("from", 1, k)))
    strings = counted.select("pair", starts.alias("s"), "count").groupBy("pair", "s").agg(F.sum("count").alias("n"))
    strings.where((F.col("n") >= least) | (F.length("s") == 1)).select("s", "n").write.parquet(path)
    strings = spark.read.parquet(path)
    single = strings.where("length(s) = 1").groupBy("s").agg(F.sum("n").alias("n"))  # its rows are those of all pairs that it begins
    return strings.where("length(s) > 1").unionByName(single.where(F.col("n") >= least))


def _freedom(texts: DataFrame, words: DataFrame, longest: int, text: str) -> DataFrame:
    """``(s, freedom)``: the smaller entropy of the characters before and after each of ``words``.  ``text`` has a space wherever there are
    other characters than Han, and at its ends."""
    places = texts.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(f"(?=(.{HAN}{{2}}.{{1,{longest - 1}}}))"), F.lit(1))).alias("around"))
    lengths = F.explode(F.sequence(F.lit(2), F.length("around") - 2)).alias("k")
    each = places.select("around", lengths).select(_part("around", 2, F.col("k")).alias("s"), _part("around", 1, F.lit(1)).alias("before"), _part("around", F.col("k") + 2, F.lit(1)).alias("after"))
    sides = F.inline(F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("beside")) for side in ("before", "after"))))
    beside = each.join(F.broadcast(words.select("s")), "s").select("s", sides).groupBy("s", "side", "beside").agg(F.count(F.lit(1)).alias("n"))
    n = F.sum("n")
    entropies = beside.groupBy("s", "side").agg((F.log(n) - F.sum(F.col("n") * F.log("n")) / n).alias("entropy"))
    return entropies.groupBy("s").agg(F.min("entropy").alias("freedom"))


def word_candidates(texts: DataFrame, lexicon: DataFrame, longest: int = 4, least: int = 20, cohesion: float = 10.0, freedom: float = 1.0) -> DataFrame:
    """``(word, n, cohesion, freedom, known)`` of every string of 2 to ``longest`` Han characters that reaches the three limits.

    ``cohesion`` is the smallest ``n * T / (l * r)`` over its cuts into parts that occur ``l`` and ``r`` times, with ``T`` Han characters in
    all texts; ``freedom`` the smaller entropy (natural logarithm) of the characters before and after it.  ``known``: the lexicon has it.
    """
    spark, path = texts.sparkSession, scratch_path(texts.sparkSession, "han-words")
    spaced = F.regexp_replace(F.concat(F.lit(" "), normalize_text("content"), F.lit(" ")), f"[^{HAN}]+", " ")
    texts.select(spaced.alias("content")).where("content != ' '").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    total = texts.agg(F.sum(F.length(F.replace("content", F.lit(" "))))).first()[0] or 0

    frequent = han_strings(texts, longest, least=least)  # a part occurs at least as often as the whole
    words = frequent.where(F.length("s").between(2, longest))
    cut = words.select("s", "n", F.explode(F.sequence(F.lit(1), F.length("s") - 1)).alias("k"))
    cut = cut.select("s", "n", _part("s", 1, F.col("k")).alias("left"), _part("s", F.col("k") + 1, F.length("s")).alias("right"))
    parts = lambda side: frequent.select(F.col("s").alias(side), F.col("n").alias(f"n_{side}"))
    ratio = F.col("n") * F.lit(float(total)) / (F.col("n_left").cast("double") * F.col("n_right"))
    whole = cut.join(parts("left"), "left").join(parts("right"), "right").groupBy("s", "n").agg(F.min(ratio).alias("cohesion"))

    whole.where(F.col("cohesion") >= cohesion).write.parquet(f"{path}/words")
    whole = spark.read.parquet(f"{path}/words")
    free = whole.join(_freedom(texts, whole, longest, "content"), "s")
    known = lexicon_words(lexicon).select(F.col("word").alias("s"), F.lit(True).alias("known"))
    found = free.where(F.col("freedom") >= freedom).join(known, "s", "left")
    return found.select(F.col("s").alias("word"), "n", "cohesion", "freedom", F.coalesce("known", F.lit(False)).alias("known"))
