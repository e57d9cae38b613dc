from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from riskloom.llm.tiles import TILE_KEYS, assign_tiles


def test_tiles_are_bounded_and_cover_each_pair_once_except_within_core_class(
    spark, tmp_path
):
    member_id = F.col("id")
    class_id = F.when(member_id < 600, 0).when(member_id < 620, 1)
    members = spark.range(660).withColumns(
        {"group": member_id >= 650, "class_id": class_id}
    )
    rows_by_tile = defaultdict(list)
    for row in assign_tiles(members, F.lit(1), 20, str(tmp_path)).sort("id").collect():
        rows_by_tile[tuple(row[key] for key in TILE_KEYS)].append(row)

    pair_counts = Counter(
        (left.id, right.id)
        for (_, *blocks), tile_rows in rows_by_tile.items()
        for left, right in combinations(tile_rows, 2)
        if sorted([left.block, right.block]) == blocks
    )
    expected = [pair for pair in combinations(range(650), 2) if pair[1] >= 600]
    assert pair_counts == Counter([*expected, *combinations(range(650, 660), 2)])
    assert max(map(len, rows_by_tile.values())) <= 60
