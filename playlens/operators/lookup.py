"""Joining many rows with a lookup table although a few keys hold most of the rows.

A word like "the" is in nearly every document.  Joined on the word alone, all its rows meet in one task.  Here
each row also gets a salt from its own identity and the lookup table is repeated once per salt, so that
the rows of one key spread over as many tasks.  Where the lookup table is small, Spark broadcasts it by its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, salt_by: Sequence[str], how: str = "inner", salts: int = SALTS) -> DataFrame:
    """``rows.join(lookup, key, how)`` for ``how`` inner or left; ``lookup`` has one row per ``key``.  ``salt_by`` names
    columns of ``rows`` that differ between the rows of one key."""
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins keep a row once when the lookup table is repeated")
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(*salt_by), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [key, "__salt"], how).drop("__salt")
