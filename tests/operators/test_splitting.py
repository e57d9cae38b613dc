from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators.splitting import split_by_class
from tests.support import collect_sorted_tuples


def create_labelled_df(spark, num_negatives, num_positives):
    """Create a DataFrame of negative and positive rows, followed by three with a null label."""
    label = F.when(
        F.col("id") < num_negatives + num_positives, F.col("id") >= num_negatives
    )
    return spark.range(num_negatives + num_positives + 3).withColumn("label", label)


@pytest.mark.parametrize("sizes", [(40_003, 1_017), (3, 1), (8, 0), (0, 0)])
def test_stratified_split_has_exact_sizes_per_class(spark, sizes):
    expected = Counter()
    for label, class_size in zip((False, True), sizes):
        test_size = round(class_size / 5)
        validation_size = round((class_size - test_size) / 5)
        split_sizes = {
            "test": test_size,
            "validation": validation_size,
            "train": class_size - test_size - validation_size,
        }
        expected.update({(label, name): count for name, count in split_sizes.items()})

    split = split_by_class(create_labelled_df(spark, *sizes), "id", "label")
    assert Counter(collect_sorted_tuples(split.rows, "label", "split")) == expected
    assert split.training_rows == expected[False, "train"] + expected[True, "train"]


def test_class_weights_balance_training_set(spark):
    train_df = split_by_class(create_labelled_df(spark, 950, 50), "id", "label").part(
        "train"
    )
    weight_sums = dict(train_df.groupBy("label").sum("class_weight").collect())
    assert weight_sums == pytest.approx({False: 608, True: 608})


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = create_labelled_df(spark, 900, 100)
    baseline = collect_sorted_tuples(split_by_class(df, "id", "label").rows)
    assert (
        collect_sorted_tuples(split_by_class(df.repartition(5), "id", "label").rows)
        == baseline
    )
    assert (
        collect_sorted_tuples(split_by_class(df, "id", "label", seed=1).rows)
        != baseline
    )


def test_split_is_independent_of_id_order(spark):
    split_df = split_by_class(create_labelled_df(spark, 20_000, 0), "id", "label").rows
    for _, mean_id in split_df.groupBy("split").avg("id").collect():
        assert mean_id == pytest.approx(10_000, rel=0.04)
