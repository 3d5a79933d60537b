"""Assign rows to shards with a consistent hashing lookup table (Eisenbud et al., "Maglev", 2016).

Slot counts differ by at most one between shards, and adding or removing a shard reassigns close to the minimum
number of rows. A row's shard depends only on its key, the shard names and the table size.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from staymatch.functions.sql import quoted

DEFAULT_SLOTS = 65_537
# Cap on the broadcast table size. Large enough to balance 10,000 shards to within 1%.
MAX_SLOTS = 1 << 20


def make_shard_names(n_shards: int) -> list[str]:
    """Generate shard names. Names are stable when ``n_shards`` changes, so each shard keeps most of its rows."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def assign_slots(shards: Sequence[str], n_slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard for each slot. Shards take their next preferred free slot round-robin, in name order."""
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % divisor == 0 for divisor in range(2, isqrt(n_slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, not {n_slots}")
    if not 0 < len(set(shards)) == len(shards) <= n_slots:
        raise ValueError(f"Give between 1 and {n_slots} shards, with different names")
    owners: list[str | None] = [None] * n_slots
    round_robin = cycle(
        [(shard, _slot_permutation(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, n_slots):
        owners[next(slot for slot in preferences if owners[slot] is None)] = shard
    return owners


def _slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Generate a shard's slot preference order. ``n_slots`` is prime, so any stride visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return (position % n_slots for position in count(offset, stride))


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return ``assign_slots`` as ``(slot, shard)`` rows, exploded from one literal to avoid using Python workers."""
    shard_indices = {shard: str(index) for index, shard in enumerate(shards)}
    owners = split(
        lit(",".join(shard_indices[shard] for shard in assign_slots(shards, n_slots))),
        ",",
    ).cast("array<int>")
    lookup_df = spark.range(1, numPartitions=1).select(
        posexplode(owners).alias("slot", "owner")
    )
    return lookup_df.select("slot", lit(list(shards))[col("owner")].alias("shard"))


def with_shard(
    rows: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the ``shard`` column, using a broadcast join to avoid a shuffle.

    The key is hashed as a string, so its integer width does not matter. Rows with equal keys, including null keys,
    are assigned to the same shard. No rows are dropped.
    """
    lookup_df = broadcast(build_lookup_table(rows.sparkSession, shards, n_slots)).alias(
        "lookup"
    )
    slot = pmod(xxhash64(col(f"placed.{quoted(key)}").cast("string")), lit(n_slots))
    other_cols = [
        f"placed.{quoted(name)}" for name in rows.columns if name.lower() != "shard"
    ]
    return (
        rows.alias("placed")
        .join(lookup_df, slot == col("lookup.slot"), "left")
        .select(*other_cols, "lookup.shard")
    )


def write_shards(
    rows: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write a new Parquet table partitioned by shard, and return a DataFrame that reads it back.

    Adaptive query execution splits large shards, including those with a hot key, and coalesces small ones.
    """
    sharded_df = with_shard(rows, shards, key, n_slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)
