"""Partitioned ranking matches a single window over the whole table."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, rank, row_number, zeroifnull

from stockwright.operators.ranking import rank_rows, top_k_rows
from tests.comparison import assert_tables_equal
from tests.tables import make_dataframe, values

VALUE_DISTRIBUTIONS = {
    "distinct": lambda rng, n: n,
    "few values": lambda rng, n: rng.choice([None, -1, 0, 5, 5, 9]),
    "one dominant value": lambda rng, n: 100 if n % 5 else rng.randrange(200),
    "all equal": lambda rng, n: 3,
    "all null": lambda rng, n: None,
}


@pytest.mark.parametrize("per", [[], ["period"]])
@pytest.mark.parametrize("spread", VALUE_DISTRIBUTIONS)
def test_ranks_and_totals_match_single_window(spread_spark, spread, per):
    rng = random.Random(1)
    rows = [
        (n, n % 3, VALUE_DISTRIBUTIONS[spread](rng, n), rng.choice([None, -4, 1, 7]))
        for n in range(300)
    ]
    df = make_dataframe(
        spread_spark, "id long, period int, value long, amount long", rows
    )

    rank_window = Window.partitionBy(*per).orderBy(desc_nulls_last("value"))
    row_window = Window.partitionBy(*per).orderBy(desc_nulls_last("value"), "id")
    expected = df.withColumns(
        {
            "position": row_number().over(row_window).cast("long"),
            "first_peer": rank().over(rank_window).cast("long"),
            "last_peer": count("*").over(rank_window),
            "running_total": zeroifnull(F.sum("amount").over(row_window)),
            "grand_total": F.sum("amount").over(Window.partitionBy(*per)),
        }
    )
    assert_tables_equal(
        rank_rows(df, "value", ["id"], amount="amount", per=per), expected
    )


def test_tied_values_are_distributed_across_all_partitions(spread_spark):
    ranked = rank_rows(
        make_dataframe(
            spread_spark, "id long, value long", [(n, 0) for n in range(1000)]
        ),
        "value",
        ["id"],
    )
    assert len(ranked.inputFiles()) == int(
        spread_spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_top_k_returns_all_rows_when_fewer_than_k(spark):
    df = make_dataframe(
        spark, "sku_id string, value long", [("a", None), ("b", 2), ("c", 2)]
    )
    top_k = top_k_rows(df, [desc_nulls_last("value"), "sku_id"], 10)
    assert values(top_k, "sku_id", by="position") == ["b", "c", "a"]
