"""Double exponential smoothing of many keyed series in one pass.

``s1[t] = (1 - d) * x[t] + d * s1[t-1]`` and the same smoothing of ``s1`` gives ``s2``; both start at ``x[1]``.  A window
frame cannot read its own previous output, so a series is cut into blocks of ``BLOCK`` consecutive months, and
each block is folded month by month with both values as the state, exactly as the recurrence is written.

What a full block hands to the next one is linear in its start: its fold from zeros plus the start times the step's
matrix to the power of ``BLOCK``.  With N the matrix that feeds ``s1`` into ``s2``, N * N is zero, so that power is just
``d ** BLOCK`` and ``BLOCK * (1 - d) * d ** BLOCK``.  Those few values are chained per series, one for each full block.  Series that fit
in a block have none, and Spark drops the chain from their plan at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 128


def _state(s1: Column, s2: Column) -> Column:
    return F.struct(s1.cast("double").alias("s1"), s2.cast("double").alias("s2"))


def _step(state: Column, t: Column, x: Column, d: Column) -> Column:
    s1 = F.when(t == 1, x).otherwise((1.0 - d) * x + d * state["s1"])
    return _state(s1, F.when(t == 1, x).otherwise((1.0 - d) * s1 + d * state["s2"]))


def smooth_twice(df: DataFrame, keys: Sequence[str], t: str, x: str, decay: float | Column) -> DataFrame:
    """Add ``s1`` and ``s2``.  ``t`` must run 1..n without gaps or repeats within each key; ``decay``, the weight of
    the previous value, lies in [0, 1] and may be a column that is constant within each key."""
    if isinstance(decay, (int, float)) and not 0.0 <= decay <= 1.0:
        raise ValueError("the decay must lie in [0, 1]")
    d = decay if isinstance(decay, Column) else F.lit(float(decay))
    others = [c for c in df.columns if c not in keys and c != t]
    # Each month travels whole inside its block, so the result needs no join back.
    item = F.struct(F.col(t).alias("t"), F.col(x).cast("double").alias("x"), F.struct(*others).alias("row"))
    blocks = df.groupBy(*keys, F.floor((F.col(t) - 1) / F.lit(BLOCK)).alias("__block")).agg(
        F.array_sort(F.collect_list(item)).alias("__items"), F.first(d).alias("__d")
    )

    zero = _state(F.lit(0.0), F.lit(0.0))
    full = blocks.where(F.size("__items") == BLOCK)
    ends = full.select(*keys, "__block", "__d", F.aggregate("__items", zero, lambda s, e: _step(s, e["t"], e["x"], F.col("__d"))).alias("end"))
    chain = ends.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("__block", "end"))).alias("ends"), F.first("__d").alias("__d"))
    power = F.pow("__d", F.lit(float(BLOCK)))

    def carry(done: Column, e: Column) -> Column:
        last = F.coalesce(F.try_element_at(done, F.lit(-1))["start"], zero)
        start = _state(e["end"]["s1"] + power * last["s1"], e["end"]["s2"] + power * last["s2"] + BLOCK * (1.0 - F.col("__d")) * power * last["s1"])
        return F.concat(done, F.array(F.struct((e["__block"] + 1).alias("block"), start.alias("start"))))

    empty = F.array().cast("array<struct<block: bigint, start: struct<s1: double, s2: double>>>")
    starts = chain.select(*keys, F.explode(F.aggregate("ends", empty, carry)).alias("c")).select(*keys, F.col("c.block").alias("__block"), F.col("c.start").alias("__start"))
    staged = blocks.join(starts, [*keys, "__block"], "left").withColumn("__start", F.coalesce("__start", zero))

    def append(done: Column, e: Column) -> Column:
        last = F.coalesce(F.try_element_at(done, F.lit(-1)), F.col("__start"))
        return F.concat(done, F.array(_step(last, e["t"], e["x"], F.col("__d"))))

    states = F.aggregate("__items", F.array().cast("array<struct<s1: double, s2: double>>"), append)
    months = staged.select(*keys, F.explode(F.arrays_zip("__items", states.alias("states"))).alias("m"))
    row = F.col("m.__items")
    return months.select(
        *keys, row["t"].alias(t), *(row["row"][c].alias(c) for c in others), F.col("m.states.s1").alias("s1"), F.col("m.states.s2").alias("s2")
    )
