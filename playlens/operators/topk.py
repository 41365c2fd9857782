"""Per-group top-k.

``row_number() <= k`` over a partitioned window is planned by Spark with a
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k rows per
group: a genre holding a third of the catalog costs no more to rank than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``; ``rank_col`` counts from 1.

    ``order`` must end with a unique key so that ranks are deterministic.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
