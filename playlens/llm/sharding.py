"""Placing documents on shards through a lookup table that the shards fill by turns.

Each shard has its own order of preference over the slots of a table of prime size.  Taking
turns, in proportion to their weights, the shards claim the first slot on their list that is
still free until the table is full.  A document's key hashes to a slot and the slot names its shard: one step,
however many shards there are.  Slots are shared out almost evenly, and when a shard is added or
removed nearly all other documents stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Mapping[str, int], slots: int = SLOTS) -> np.ndarray:
    """The shard number (position in the sorted names) of each slot.  ``shards`` maps a name to its
    weight, a positive whole number: how many slots it claims per turn."""
    if not shards or min(shards.values()) < 1:
        raise ValueError("give at least one shard, with weights of 1 or more")
    if not _is_prime(slots) or slots < 2 * sum(shards.values()):
        raise ValueError("the table needs a prime number of slots, at least twice the sum of weights")
    names = sorted(shards)
    seeds = [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=16).digest(), "big") for n in names]
    offset, skip = [s % slots for s in seeds], [(s >> 64) % (slots - 1) + 1 for s in seeds]
    table = np.full(slots, -1, np.int32)
    tried, free = [0] * len(names), slots
    while free:
        for k, name in enumerate(names):
            for _ in range(min(shards[name], free)):
                while table[slot := (offset[k] + tried[k] * skip[k]) % slots] >= 0:
                    tried[k] += 1
                table[slot] = k
                free -= 1
    return table


def assign(docs: DataFrame, shards: Mapping[str, int], id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``(doc_id, slot, shard)`` of every row.  Equal ids share a shard; null ids share the slot of
    the null key.  The broadcast table has ``slots`` rows, whatever the size of the input."""
    names = sorted(shards)
    table = fill_table(shards, slots)
    rows = [(i, names[k]) for i, k in enumerate(table.tolist())]
    lookup = docs.sparkSession.createDataFrame(rows, "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(slots)).cast("int")
    keyed = docs.select(F.col(id_col).alias("doc_id"), slot.alias("slot"))
    return keyed.join(F.broadcast(lookup), "slot").select("doc_id", "slot", "shard")
