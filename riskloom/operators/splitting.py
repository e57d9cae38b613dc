"""Reproducible stratified train/validation/test splits with exact per-class sizes."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.rules import first_match

# Hashes are first counted in a histogram of 2 ** 14 buckets. This bounds the counts collected to
# the driver, and only the rows of four buckets need sorting.
_BUCKET_BITS = 14


@dataclass(frozen=True)
class Split:
    """``rows`` with ``split`` and ``class_weight`` columns, plus the training row count."""

    rows: DataFrame
    training_rows: int

    def part(self, *names: str) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*names))


def split_by_class(
    df: DataFrame,
    id_column: str,
    label_column: str,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    seed: int = 42,
) -> Split:
    """Assign each labelled row to ``test``, ``validation`` or ``train``, stratified by class.

    Each class is ordered by a seeded hash of its unique integer ids. The first ``test_fraction``
    goes to the test set, and ``validation_fraction`` of the remainder to the validation set. Only
    the hashes at these boundaries are looked up, so the rows are never shuffled and the result is
    independent of their order and partitioning.

    ``class_weight`` is 1 for negative rows. Positive rows are weighted to balance the two classes
    in the training set.
    """
    labelled = df.filter(F.col(label_column).isNotNull())
    # xxhash64 is a bijection on a single 64-bit value, so there are no collisions.
    id_hash = F.xxhash64(F.lit(seed), F.col(id_column).cast("bigint"))
    order = _RandomOrder(
        labelled.select(F.col(label_column).alias("label"), id_hash.alias("draw"))
    )

    test_end = {
        label: round(test_fraction * size) for label, size in order.sizes.items()
    }
    validation_end = {
        label: test_end[label] + round(validation_fraction * (size - test_end[label]))
        for label, size in order.sizes.items()
    }
    train_sizes = {
        label: size - validation_end[label] for label, size in order.sizes.items()
    }
    boundary_hashes = order.draws_at({*test_end.items(), *validation_end.items()})

    def is_within(end_ranks: dict[bool, int]) -> Column:
        cutoffs = {
            label: F.lit(boundary_hashes.get((label, end)))
            for label, end in end_ranks.items()
        }
        return id_hash <= F.when(F.col(label_column), cutoffs[True]).otherwise(
            cutoffs[False]
        )

    split_name = first_match(
        {"test": is_within(test_end), "validation": is_within(validation_end)}, "train"
    )
    weight = F.when(
        F.col(label_column), train_sizes[False] / max(train_sizes[True], 1)
    ).otherwise(1.0)
    assigned = labelled.withColumns({"split": split_name, "class_weight": weight})
    return Split(assigned, sum(train_sizes.values()))


class _RandomOrder:
    """Exact order statistics of the uniform ``draw`` hash column within each boolean ``label``."""

    def __init__(self, hashes: DataFrame):
        self._draws = hashes.withColumn(
            "bucket", F.shiftright("draw", 64 - _BUCKET_BITS)
        )
        self._histogram = {False: {}, True: {}}
        for label, bucket, size in sorted(
            self._draws.groupBy("label", "bucket").count().collect()
        ):
            self._histogram[label][bucket] = size
        self.sizes = {
            label: sum(sizes.values()) for label, sizes in self._histogram.items()
        }

    def draws_at(self, ranks: set[tuple[bool, int]]) -> dict[tuple[bool, int], int]:
        """Return the hash at each (label, rank) pair. Ranks are 1-based; rank 0 is omitted."""
        targets = {
            self._locate(label, rank): (label, rank) for label, rank in ranks if rank
        }
        bucket_rank = F.row_number().over(
            Window.partitionBy("label", "bucket").orderBy("draw")
        )
        candidates = (
            self._draws.filter(
                F.col("bucket").isin([bucket for _, bucket, _ in targets])
            )
            .withColumn("place", bucket_rank)
            .filter(F.col("place").isin([position for _, _, position in targets]))
        )
        hashes = {
            (row.label, row.bucket, row.place): row.draw for row in candidates.collect()
        }
        return {rank: hashes[location] for location, rank in targets.items()}

    def _locate(self, label: bool, rank: int) -> tuple[bool, int, int]:
        sizes = self._histogram[label]
        bucket_ends = zip(sizes, accumulate(sizes.values()))
        bucket, end = next((bucket, end) for bucket, end in bucket_ends if end >= rank)
        return label, bucket, rank - (end - sizes[bucket])
