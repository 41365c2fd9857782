"""Whole numbers as names for equal values, without a task that sees all copies of one value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import scratch_path


def dense_names(rows: DataFrame, keys: Sequence[str], refs: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``refs``, ``keep`` and ``name``: the rank of each row's ``keys`` among all distinct keys.

    Keys must not be null.  Rows are sorted by keys and refs over range partitions, so equal keys may
    lie in several partitions.  Each partition ranks its own keys and reports its first and last one;
    from these reports, one row per partition, follow the numbers to add.  The ranks are written
    before they are used: what the reports say then holds whatever is computed again.
    """
    spark = rows.sparkSession
    kept = [*refs, *keep]
    ranged = rows.repartitionByRange(*keys, *refs).sortWithinPartitions(*keys, *refs)
    staged = ranged.select(*kept, F.struct(*keys).alias("key"), F.spark_partition_id().alias("part"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        part, names = 0, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column(len(kept))
            changed = np.zeros(batch.num_rows, bool)
            for field in key.flatten():
                changed[1:] |= pc.not_equal(field[1:], field[:-1]).to_numpy(zero_copy_only=False)
            part = batch.column(len(kept) + 1)
            changed[0] = last is None or key[0].as_py() != last
            ranks = names + np.cumsum(changed)
            names = int(ranks[-1])
            first, last = first or key[0].as_py(), key[-1].as_py()
            none = pa.nulls(batch.num_rows, key.type)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], part, pa.array(ranks, pa.int64()), none, none], names=fields)
            part = part[0].as_py()
        if first:
            report = [*(pa.nulls(1, t) for t in types), pa.array([part], pa.int32()), pa.array([names + 1], pa.int64())]
            yield pa.RecordBatch.from_arrays([*report, *(pa.array([k], key.type) for k in (first, last))], names=fields)

    fields = [*kept, "part", "rank", "first", "last"]
    schema = staged.select(*kept, "part", F.lit(None).cast("bigint").alias("rank"), F.expr("if(rand() < 2, key, null)").alias("first"), F.expr("if(rand() < 2, key, null)").alias("last")).schema
    for field in schema:
        field.nullable = True
    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(schema[c].dataType) for c in kept]
    path = scratch_path(spark, "names")
    staged.mapInArrow(rank, schema).write.parquet(path)
    written = spark.read.parquet(path)

    offsets, total, before = [], 0, None
    for r in written.where("first is not null").select("part", "rank", "first", "last").orderBy("part").collect():
        offset = total - (r["first"] == before)
        offsets.append((r["part"], offset))
        total, before = offset + r["rank"], r["last"]
    lookup = spark.createDataFrame(offsets, "part int, before bigint")
    named = written.where("first is null").join(F.broadcast(lookup), "part")
    return named.select(*kept, (F.col("rank") + F.col("before")).alias("name"))
