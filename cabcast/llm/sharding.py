"""Places documents on shards by a lookup table that changes little when shards do.

Each shard has its own order of preference over a prime number of slots. In
turns, every shard claims the next slot of its order that is still free. The
shards thus hold equally many slots, and when one goes, almost only its own
slots change hands. A document's slot is its key's hash modulo the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.shared import as_rows

#: Slots, a prime number well above a hundred times the shards.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard that holds each slot. ``slots`` must be a prime number above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) < slots or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError("shards must differ, and slots must be a prime number above their number")
    hashes = [(xxhash.xxh64_intdigest(s, 1) % slots, xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1) for s in shards]
    orders = [(start + step * np.arange(slots, dtype=np.int64)) % slots for start, step in hashes]
    table, at, left = np.full(slots, -1), [0] * len(shards), slots
    while left:
        for shard, order in enumerate(orders):
            while table[order[at[shard]]] >= 0:
                at[shard] += 1
            table[order[at[shard]]] = shard
            left -= 1
            if not left:
                break
    return table


def placed(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``key, slot, shard`` for every row of ``docs``.

    Equal keys share a shard, null keys too. The table has ``slots`` rows whatever
    the data, so it is broadcast.
    """
    spark = docs.sparkSession
    owners = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots).tolist())]
    table = F.broadcast(spark.createDataFrame(owners, "slot long, shard string"))
    rows = as_rows(docs.select(key)).withColumn("slot", F.pmod(F.xxhash64(F.col("row").getField(key)), F.lit(slots)))
    return rows.join(table, "slot").select("row.*", "slot", "shard")
