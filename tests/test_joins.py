"""Tests that lookup joins match plain joins and distribute skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stockwright.operators import joins
from stockwright.operators.joins import lookup_join, combine_aggregates
from stockwright.sizes import fits_broadcast, repartition_across_cores
from tests.comparison import assert_tables_equal


def make_skewed_rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 4 WHEN id % 101 > 0 THEN id END AS key"
    return spark.range(0, 20_000, numPartitions=5).selectExpr(key_expr, "id")


def make_lookup_table(spark):
    return spark.range(1, 20_000, 3).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("derived", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spread_spark, how, derived):
    df = make_skewed_rows(spread_spark)
    lookup_df = make_lookup_table(spread_spark)
    assert_tables_equal(
        lookup_join(df, lookup_df, "key", how, derived=derived),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("most_sketches", [joins.MOST_SKETCHES, 2])
def test_lookup_join_distributes_skewed_key_across_partitions(
    spread_spark, monkeypatch, most_sketches
):
    monkeypatch.setattr(joins, "MOST_SKETCHES", most_sketches)
    joined = lookup_join(
        make_skewed_rows(spread_spark), make_lookup_table(spread_spark), "key", "left"
    )
    partition_stats = (
        joined.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max("value"))
    )
    assert max(row[1] for row in partition_stats.collect()) < 20_000 / 5


def test_fits_broadcast_respects_session_threshold(spark, spread_spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spread_spark.range(1))


def test_repartition_across_cores_applies_only_to_small_dataframes(spark):
    large_df = spark.range(10**12)
    assert repartition_across_cores(large_df, "id") is large_df
    partition_ids = (
        repartition_across_cores(spark.range(1000, numPartitions=1), "id")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids.count() == spark.sparkContext.defaultParallelism


def test_combine_aggregates_preserves_nulls(spark):
    left = spark.sql("SELECT 1 AS a, CAST(NULL AS INT) AS b")
    right = spark.sql("SELECT 'x' AS c")
    assert [tuple(row) for row in combine_aggregates(left, right).collect()] == [
        (1, None, "x")
    ]
