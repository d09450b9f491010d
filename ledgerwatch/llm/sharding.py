"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own; shards take
turns in claiming their next free slot.  The table is even to within one slot, placement
costs one look-up, and adding or removing a shard moves few slots between the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_table(shards: list[str], size: int = 65_537) -> list[int]:
    """The shard number of every slot.  ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be distinct, and at least one")
    if size <= len(shards) or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"{size} is not a prime above the number of shards")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    slots, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), size)):
            while slots[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            slots[at[shard]] = shard
            free -= 1
            if not free:
                break
    return slots


def place(rows: DataFrame, key: str, shards: list[str], size: int = 65_537) -> DataFrame:
    """``rows`` with their ``slot`` and ``shard`` (its name), decided by the hash of ``key`` alone.

    Equal keys share a shard; a null key counts as one key.  The broadcast table has
    ``size`` rows, however many there are to place.  Columns named ``slot`` or ``shard`` are
    replaced."""
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(slot_table(shards, size))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")
