"""Assign rows to shards using a consistent-hashing lookup table.

Uses Maglev hashing (Eisenbud et al., 2016). Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few of the other shards' rows. The lookup table depends only on
the layout, so a key maps to the same shard across runs and tables.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Caps the size of the broadcast lookup table, which holds two integers per slot.
MAX_SLOTS = 2_000_003


@dataclass(frozen=True)
class ShardLayout:
    """Sharding settings. Shard IDs run from 0 to ``shards - 1``, excluding ``retired``.

    ``slots`` must be prime. With 100 slots per shard, slot counts differ by at most 1%.
    """

    shards: int = 256
    slots: int = 65_537
    retired: Sequence[int] = ()
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= len(self.active) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"A layout needs a shard, and from one slot for each to {MAX_SLOTS}."
            )
        if self.slots < 2 or not all(
            self.slots % n for n in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(
                f"The number of slots must be a prime, which {self.slots} is not."
            )

    @property
    def active(self) -> list[int]:
        return sorted(set(range(self.shards)) - set(self.retired))


def build_slot_mapping(layout: ShardLayout) -> list[int]:
    """Map slots to shards round-robin, giving each shard its most preferred free slot."""
    slot_to_shard: list[int | None] = [None] * layout.slots
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, layout)) for shard in layout.active]
    )
    for shard, preferences in islice(round_robin, layout.slots):
        slot_to_shard[
            next(slot for slot in preferences if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    No rows are dropped. Rows with equal ``key_cols``, including nulls, go to the same shard. Existing
    ``slot`` and ``shard`` columns are overwritten, and empty input returns an empty DataFrame.
    """
    slot = F.pmod(F.xxhash64(F.lit(layout.seed), *key_cols), F.lit(layout.slots)).cast(
        "int"
    )
    lookup = F.broadcast(_build_lookup_table(df.sparkSession, layout))
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition by shard and sort each shard by slot, which gives a pseudo-random row order.

    Shards too large for one task, including those skewed by a hot key, are split across tasks.
    """
    return df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory at ``path``, partitioned as ``shard=<number>``."""
    repartition_by_shard(df).write.partitionBy("shard").parquet(path)


def _iter_preferred_slots(shard: int, layout: ShardLayout) -> Iterator[int]:
    """Yield every slot once. The slot count is prime, so any stride produces a permutation."""
    digest = hashlib.sha256(f"{layout.seed}:{shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % layout.slots
    stride = int.from_bytes(digest[8:16]) % (layout.slots - 1) + 1
    return ((offset + i * stride) % layout.slots for i in range(layout.slots))


def _build_lookup_table(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    slot_to_shard = F.from_json(
        F.lit(json.dumps(build_slot_mapping(layout))), "array<int>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
