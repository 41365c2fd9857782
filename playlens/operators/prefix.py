"""Running totals and dense numbering without unbounded window partitions.

A window partitioned only by a group key sorts the whole group in one task, and an
unpartitioned window sorts the whole table in one task.  Both are avoided here.  Running
totals cut rows into blocks of at most ``block`` consecutive order values: totals are taken
inside each block, block totals are accumulated over the (much smaller) block table, and
the two are added back with an equi-join.  Dense numbering ranks rows inside range
partitions and adds the counts of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import scratch_path

DEFAULT_BLOCK = 4096


def exclusive_prefix_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: per ``partition_by`` group, the sum of ``value`` over rows with a
    smaller ``order_by`` (an integral column, unique within the group)."""
    keys = list(partition_by)
    blk = "__blk"
    staged = df.withColumn(blk, F.floor(F.col(order_by) / F.lit(block)))
    inner = Window.partitionBy(*keys, blk).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("__local", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    totals = staged.groupBy(*keys, blk).agg(F.sum(value).alias("__total"))
    outer = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, blk, F.coalesce(F.sum("__total").over(outer), F.lit(0)).alias("__offset"))
    return (
        staged.join(offsets, on=[*keys, blk], how="inner")
        .withColumn(out, F.col("__offset") + F.col("__local"))
        .drop(blk, "__local", "__offset")
    )


def dense_index(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the order ``(group_col, order_col)``
    over the whole table; the pair must be unique.

    Rows are range-partitioned on the pair itself, so the partitions hold consecutive,
    near-equal slices of the order however a group is skewed, and sorted within each
    partition.  A row's position is the number of rows in earlier partitions - a window
    over one count per partition, broadcast back - plus its rank inside its partition,
    which is the row counter of ``monotonically_increasing_id`` (its low 33 bits).  One
    shuffle, and no task ever sorts more than its own slice.  The ranked slices are written
    before they are counted, so that counts and ranks speak of the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group_col, order_col).sortWithinPartitions(group_col, order_col)
    staged = ranged.select(
        "*",
        F.spark_partition_id().alias("__pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("__pos"),
    )
    path = scratch_path(spark, "numbered")
    staged.write.parquet(path)
    staged = spark.read.parquet(path)
    counts = staged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        staged.join(F.broadcast(offsets), on="__pid", how="inner")
        .withColumn(out, (F.col("__offset") + F.col("__pos")).cast("bigint"))
        .drop("__pid", "__pos", "__offset")
    )
