"""Verdicts on URLs from allow and block rules that cover a host, its subdomains and a path prefix.

A canonical key puts the labels of a host in reverse order and the path behind them
(``net.example/`` + ``/en/``), so that a rule covers one interval of the sorted keys: all that start with its own
key.  Rules and URLs are sorted together.  Where an interval begins, its rule goes on top of the stack of
active rules; where it ends, the rule around it is on top again.  The top of the stack at a URL is
the rule with the longest path.  A rule with a path holds for subdomains too, so a URL has one key for each number of
host labels that rules have, and the longest of the rules found wins.

Rows are sorted in slices of equal size, and each slice starts with the rule that is active at its beginning: neither a
host with most of the URLs nor a long list of rules ends up in one task, and no rule list is broadcast.
Everything here is column expressions, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OPEN, URL = 0, 1  # at equal keys a rule begins before the URLs


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a column named ``url``; both empty without ``://``."""
    rest = _after_scheme(url)
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    # A host holds no slash, so the one in between keeps keys of "net" and "network" apart.
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def _events(rules: DataFrame) -> DataFrame:
    """``(key, top)``: from ``key`` on, ``top`` is the innermost active rule (its fields are null if none is)."""
    size = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"))
    rule = F.struct(size.alias("size"), F.concat("host", "path").alias("rule"), "verdict")
    rules = rules.withColumn("top", rule)
    # Only a rule for the same host with a shorter path can lie around another one.
    shorter = rules.where("path != ''").select("host", "path", F.explode(F.expr("sequence(0, length(path) - 1)")).alias("n"))
    shorter = shorter.select("host", F.col("path").alias("inner"), F.expr("left(path, n)").alias("path"))
    around = shorter.join(rules, ["host", "path"]).groupBy("host", F.col("inner").alias("path")).agg(F.max("top").alias("around"))
    key = _key(_labels(F.col("host")), F.col("path"))
    begins = rules.select(key.alias("key"), "top")
    none = F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rules.schema["top"].dataType.fields))
    # No UTF-8 text holds the byte FF, so this key follows all keys with the same start.
    ends = rules.join(around, ["host", "path"], "left").select(F.concat(key, F.lit(b"\xff")).alias("key"), F.coalesce("around", none).alias("top"))
    return begins.union(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` of every row of ``pages``.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest that fits decides, of equally long ones the one
    with the longer host.  Of rules for one host and path that disagree, ``block`` holds; rules
    with a null in any column are ignored.  ``rule`` is host and path of the deciding rule, null if none fits; then the
    verdict is ``default``.  A null URL has an empty host and path.
    """
    spark = pages.sparkSession
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").where("host != '' and path is not null")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).where("verdict is not null")
    depths = sorted(r[0] for r in rules.select(F.size(_labels(F.col("host")))).distinct().collect())  # few: hosts have few labels

    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    host, path = host_and_path(F.col("url"))
    labels = _labels(host)
    # Depth 0 fits no rule; it keeps URLs whose host is shorter than those of all rules.
    depth_of_keys = F.filter(F.array(*map(F.lit, [0, *depths])), lambda d: d <= F.size(labels))
    keys = urls.withColumn("depth", F.explode(depth_of_keys)).withColumn("key", _key(F.slice(labels, F.lit(1), F.col("depth")), path))
    events = _events(rules)
    rows = keys.select("key", F.lit(URL).alias("kind"), "page_id", "url", F.xxhash64("page_id", "url").alias("tie"))
    rows = rows.unionByName(events.withColumn("kind", F.lit(OPEN)), allowMissingColumns=True)

    order = ["key", "kind", "tie"]
    path_of_slices = scratch_path(spark, "url-slices")
    rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).write.parquet(path_of_slices)
    slices = spark.read.parquet(path_of_slices)
    last = slices.where(F.col("kind") == OPEN).groupBy("slice").agg(F.max(F.struct("key", "top")).alias("last"))
    numbers = slices.select("slice").distinct().join(last, "slice", "left")  # one row per slice
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbers.select("slice", F.last("last.top", ignorenulls=True).over(before).alias("start"))

    sweep = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = slices.withColumn("top", F.last("top", ignorenulls=True).over(sweep)).where(F.col("kind") == URL)
    found = swept.join(F.broadcast(starts), "slice").select("page_id", "url", F.coalesce("top", "start").alias("top"))
    found = found.withColumn("top", F.when(F.col("top.rule").isNotNull(), F.col("top")))
    judged = found.groupBy("page_id", "url").agg(F.max("top").alias("top"), F.count(F.lit(1)).alias("n"))
    repeats = F.expr("sequence(1L, n)")
    judged = judged.withColumn("n", (F.col("n") / F.size(depth_of_keys)).cast("bigint")).withColumn("repeat", F.explode(repeats))
    return judged.select(
        "page_id", "url", host.alias("host"), path.alias("path"), F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
