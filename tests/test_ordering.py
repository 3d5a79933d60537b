import random

import pytest

from staymatch.cluster import GROUP_ROWS
from staymatch.operators.batching import (
    assign_batches,
    assign_shuffled_batches,
    permute_ordinal,
)
from staymatch.operators.ordering import with_ordinal, with_rank
from staymatch.plans import preparation, preparation_sql
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_ordinals_follow_sort_order_with_nulls_last(spark, many_ranges):
    df = spark.range(1000).selectExpr(
        "IF(id % 50 = 0, NULL, pmod(xxhash64(id), 300)) AS key"
    )
    numbered_rows = with_ordinal(df, ["key"]).sort("ordinal").collect()
    assert [row.ordinal for row in numbered_rows] == list(range(1000))
    assert [row.key for row in numbered_rows] == sorted(
        (row.key for row in df.collect()), key=lambda k: (k is None, k)
    )


def test_ordinals_restart_in_each_group(spark, many_ranges):
    df = spark.range(500).selectExpr(
        "array('b', 'it\\'s', '￮', '\U0001f3e8', 'b')[int(id % 5)] AS part", "id"
    )
    batches_pdf = (
        assign_batches(df, ["id"], size=64, per="part").toPandas().sort_values("id")
    )
    assert (batches_pdf.ordinal == batches_pdf.groupby("part").cumcount()).all()
    assert (batches_pdf.batch_id == batches_pdf.ordinal // 64).all()


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, many_ranges):
    numbered_df = with_ordinal(
        spark.range(0, 8000, numPartitions=16).selectExpr("'same' AS key"), ["key"]
    )
    assert sorted(row.ordinal for row in numbered_df.collect()) == list(range(8000))
    assert len(numbered_df.inputFiles()) >= 6


@pytest.mark.parametrize("limit", [3, 40, 10_000])
@pytest.mark.parametrize("tolerance", [0.0, 0.25])
def test_ranks_match_brute_force(spark, configure, many_ranges, limit, tolerance):
    configure(GROUP_ROWS, limit)
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(40))]),
            rng.randrange(-20, 20) / 8,
        )
        for _ in range(300)
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "g string, score double"),
        ["g"],
        "score",
        "rank",
        tolerance,
    )
    expected = [
        (
            g,
            s,
            1
            + sum(
                other_g == g and other_s > s + tolerance for other_g, other_s in rows
            ),
        )
        for g, s in rows
    ]
    assert sorted(map(tuple, ranked_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("count", [1, 2, 7, 64, 1001])
def test_permute_ordinal_is_a_permutation(spark, count):
    permuted_df = spark.range(count).selectExpr(permute_ordinal("id", count, 3, 1))
    assert sorted(row[0] for row in permuted_df.collect()) == list(range(count))


def test_shuffled_batches_depend_on_seed_but_not_on_partitioning(spark):
    df = spark.range(300).selectExpr("id % 100 AS id")
    shuffled_df = assign_shuffled_batches(df, 2, size=32)
    assert_same_rows(
        assign_shuffled_batches(df.repartition(5), 2, size=32), shuffled_df
    )
    assert (
        assign_shuffled_batches(df, 2, size=32, seed=1).intersect(shuffled_df).count()
        < 30
    )


def test_each_epoch_contains_full_training_set_in_uncorrelated_order(spark, data_dir):
    key_columns = list(preparation.EXAMPLE_KEY)
    batches_df = preparation.shuffled_batches(spark, data_dir)
    train = run_duckdb_sql(preparation_sql.TRAIN_EXAMPLES, data_dir).select(key_columns)
    orderings_pdf = (
        train.to_pandas()
        .sort_values(key_columns)[["search_id", "impression_prop_id"]]
        .rank()
    )
    for epoch in (1, 2, 3):
        epoch_df = batches_df.where(f"epoch = {epoch}")
        assert_same_rows(epoch_df.select(key_columns), train)
        epoch_df = epoch_df.toPandas().sort_values(key_columns)
        assert (
            sorted(epoch_df.ordinal) == list(range(train.num_rows))
            and (epoch_df.batch_id == epoch_df.ordinal // 2048).all()
        )
        assert (
            orderings_pdf.corrwith(epoch_df.ordinal.set_axis(orderings_pdf.index))
            .abs()
            .max()
            < 0.1
        )
        orderings_pdf[epoch] = epoch_df.ordinal.to_numpy()
