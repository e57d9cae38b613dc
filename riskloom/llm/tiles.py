"""Partition the pairwise comparisons within large groups into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import attach
from riskloom.sources.folders import materialize

TILE_KEYS = ("group", "first_block", "second_block")


def assign_tiles(
    members: DataFrame, row_load: Column, block_load: int, scratch_dir: str
) -> DataFrame:
    """Assign each ``group`` member a ``block`` and replicate it to every tile containing that block.

    The blocks of any two members form exactly one tile, though pairs with the same ``class_id`` may
    be skipped. A group with a total load of at most twice ``block_load`` is a single block; larger
    groups are hash-partitioned by ``id``. Blocks of a group's largest class (its core) are not paired
    with each other, so the tile count grows linearly with the size of a near-duplicate cluster.
    """
    class_loads = members.groupBy("group", "class_id").agg(
        F.sum(row_load).alias("load")
    )
    largest_class = F.max(F.when(F.isnotnull("class_id"), F.struct("load", "class_id")))
    core_load = F.zeroifnull(largest_class["load"])
    group_layouts = class_loads.groupBy("group").agg(
        (F.sum("load") > 2 * block_load).alias("is_large"),
        largest_class["class_id"].alias("core"),
        F.ceil(core_load / block_load).alias("core_blocks"),
        F.ceil((F.sum("load") - core_load) / block_load).alias("loose_blocks"),
    )
    large_groups = materialize(
        group_layouts.filter("is_large").drop("is_large"), scratch_dir
    )

    is_core = F.col("class_id") == F.col("core")
    num_non_core_blocks = F.col("loose_blocks")
    core_block_id = num_non_core_blocks + assign_block("core_blocks")
    num_paired_blocks = num_non_core_blocks + F.when(is_core, 0).otherwise(
        F.col("core_blocks")
    )
    return (
        attach(members, large_groups, "group")
        .fillna({"loose_blocks": 1, "core_blocks": 0})
        .filter(num_paired_blocks > 0)
        .withColumn(
            "block",
            F.when(is_core, core_block_id).otherwise(assign_block("loose_blocks")),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            *members.columns,
            "block",
            F.least("block", "other").alias("first_block"),
            F.greatest("block", "other").alias("second_block"),
        )
    )


def assign_block(num_blocks_col: str) -> Column:
    """Return a member's block index, computed by hashing its ``id``."""
    return F.pmod(F.xxhash64("id"), F.col(num_blocks_col))
