"""Placing rows on shards with a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table.
The shards take turns: each claims the next free slot it prefers, until the
table is full. A key is hashed to a slot, and the slot names the shard. Shards
get equal numbers of slots (within one), and when a shard is added or removed,
most slots keep their owner, so most rows stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table: a prime, and the size bound of what is broadcast.
TABLE_SLOTS = 65_537


def _number(shard: str, use: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{use}:{shard}".encode(), digest_size=8).digest(), "big")


def slot_owners(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot of the table, the index of the shard that claimed it.

    ``slots`` must be a prime well above the number of shards; the shards' names
    must differ. A shard prefers the slots ``first, first + step, first + 2 * step``
    and so on, which visits each slot once because ``slots`` is prime.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    wanted = [_number(s, "first") % slots for s in shards]
    steps = [_number(s, "step") % (slots - 1) + 1 for s in shards]
    owners = [-1] * slots
    free = slots
    while free:
        for shard, step in enumerate(steps):
            slot = wanted[shard]
            while owners[slot] >= 0:
                slot = (slot + step) % slots
            owners[slot] = shard
            wanted[shard] = (slot + step) % slots
            free -= 1
            if not free:
                break
    return owners


def slot_of(key: Column, row: Column, slots: int = TABLE_SLOTS) -> Column:
    """The slot a key hashes to. Rows without a key are spread by the hash of ``row``."""
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(row)), F.lit(slots)).cast("int")


def place_on_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` (the shard's name).

    Equal keys land on one shard. Rows with a null key are spread over all shards
    by their other values, so that they do not meet on one. Columns of ``rows``
    that are already named ``slot`` or ``shard`` are replaced. The lookup table
    has ``slots`` rows whatever the data's size, so it is always broadcast.
    """
    spark: SparkSession = rows.sparkSession
    names = list(shards)
    table = spark.createDataFrame(
        [(slot, names[owner]) for slot, owner in enumerate(slot_owners(names, slots))], "slot int, shard string")
    rows = rows.drop("slot", "shard")
    others = F.struct(*[F.col(f"`{c}`").cast("string") for c in rows.columns if c != key] or [F.lit(0)])
    return rows.withColumn("slot", slot_of(F.col(key), others, slots)).join(F.broadcast(table), "slot")


def write_shards(rows: DataFrame, path: str, key: str, shards: Sequence[str]) -> None:
    """Write each shard's rows to its own folder ``shard=<name>`` under ``path``.

    Rows are dealt out by slot, so a shard is written by several tasks.
    """
    placed = place_on_shards(rows, key, shards)
    placed.repartition("slot").drop("slot").write.partitionBy("shard").parquet(path)
