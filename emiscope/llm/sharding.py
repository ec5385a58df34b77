"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table; shards take turns claiming their next free slot until the table is
full. Each shard gets an equal share of the slots (within one), and adding or
removing a shard moves little more than that shard's own slots. A document is
placed by hashing its key to a slot and looking the slot up.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1_000_003


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def slot_owners(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard owning it.

    ``table_size`` must be a prime of at least the number of shards (about 100
    slots per shard keep shares even) and at most ``MAX_TABLE_SIZE``, which
    bounds what is broadcast.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if not _is_prime(table_size) or not len(shards) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"table_size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}")
    place, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "little") % table_size)
        step.append(int.from_bytes(digest[8:], "little") % (table_size - 1) + 1)
    owner = [-1] * table_size
    free = table_size
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % table_size
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot, shard); at most ``MAX_TABLE_SIZE`` rows."""
    owner = slot_owners(shards, table_size)
    return spark.createDataFrame(pa.table({
        "slot": pa.array(range(table_size), pa.int64()),
        "shard": pa.array([shards[i] for i in owner], pa.string()),
    }))


def assign_shards(docs: DataFrame, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """One row (doc_id, slot, shard) per document, placed by its ``doc_id``.

    Rows sharing a doc_id share a shard. Rows with a null doc_id are placed by
    their text, so they spread over the shards; if the text is null too they
    all go to one slot. No rows move between tasks: the lookup table is
    broadcast and every task places its own rows.
    """
    key = (F.when(docs["doc_id"].isNotNull(), F.xxhash64(docs["doc_id"]))
           .otherwise(F.xxhash64(docs["text"])))
    placed = docs.select(docs["doc_id"], F.pmod(key, F.lit(table_size)).alias("slot"))
    table = lookup_table(docs.sparkSession, shards, table_size)
    return placed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")
