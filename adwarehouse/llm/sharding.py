"""Placing documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a table in an order of its own, a permutation
drawn from its name. Shards take turns claiming their next free slot until the
table is full, so each gets an equal share within one slot, and a shard that
joins or leaves moves few documents besides its own. The table has a fixed
prime size whatever the data, which bounds what is broadcast; placing a
document is one lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that owns it. ``size`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, one at least and no more than the table has slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime, else a shard's steps miss some slots")
    draws = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "big") for name in shards]
    at = [draw % size for draw in draws]
    step = [(draw >> 64) % (size - 1) + 1 for draw in draws]
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, shards: Sequence[str], key_columns: Sequence[str] = ("doc_id",),
                  shard_column: str = "shard", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the name of each row's shard in ``shard_column``.

    Rows with equal keys share a shard. A key that is NULL throughout says
    nothing about the row, so such rows are spread by their whole content.
    All columns and rows stay; a column already named ``shard_column`` is
    replaced.
    """
    names = list(shards)
    slots = docs.sparkSession.createDataFrame(
        [(slot, names[shard]) for slot, shard in enumerate(lookup_table(names, size))], "slot int, shard string")
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() != shard_column.lower()]
    keys = [F.col(f"`{c}`") for c in key_columns]
    known = F.coalesce(*[k.isNotNull() for k in keys]) if len(keys) == 1 else F.exists(F.array(*[k.isNotNull() for k in keys]), lambda x: x)
    place = F.when(known, F.xxhash64(*keys)).otherwise(F.xxhash64(*keep))
    # The document travels as one column, so that none of its own can clash.
    placed = docs.select(F.struct(*keep).alias("document"), F.pmod(place, F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(slots), "slot").select("document.*", F.col("shard").alias(shard_column))
