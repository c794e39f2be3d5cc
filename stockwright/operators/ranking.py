"""Global row numbers, ranks and running totals that avoid moving the whole table to a single partition."""

from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from stockwright.functions.measures import total
from stockwright.sources.schemas import LONG, schema
from stockwright.sources.workspace import materialize, create_local_dataframe


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", position.cast("long"))


def rank_rows(
    df: DataFrame,
    rank_by: str,
    tiebreakers: Sequence[Column | str],
    *,
    amount: str | None = None,
    per: Sequence[str] = ()
) -> DataFrame:
    """Rank all rows by ``rank_by`` (descending, nulls last), then by ``tiebreakers``, and add:

    - ``position``: the 1-based row number;
    - ``first_peer`` and ``last_peer``: the first and last position with the same ``rank_by`` value;
    - ``running_total`` and ``grand_total``: the cumulative and overall sums of ``amount``.

    ``tiebreakers`` must make the ordering unique. ``per`` lists low-cardinality grouping columns, such as a
    period; each group is ranked independently.

    Range partitioning splits the sorted rows evenly, even when most share one value. Window functions run
    within each partition, and a one-row summary per partition provides the global offsets.
    """
    ordered = df.orderBy(*per, desc_nulls_last(rank_by), *tiebreakers)
    rows = materialize(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_key = [*per, "_slice"]
    amount_expr = col(amount) if amount else lit(0)

    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peer_window = Window.partitionBy(*partition_key, rank_by)
    position = col("position")
    first_peer = when(position <= col("_head_end"), col("_head_start")).otherwise(
        F.min(position).over(peer_window)
    )
    last_peer = when(position >= col("_tail_start"), col("_tail_end")).otherwise(
        F.max(position).over(peer_window)
    )
    return (
        rows.join(
            broadcast(_slice_offsets(rows, rank_by, amount_expr, per)), partition_key
        )
        .withColumn("position", col("_id") + col("_shift"))
        .withColumn(
            "running_total",
            col("_total_before") + zeroifnull(F.sum(amount_expr).over(running_window)),
        )
        .withColumns({"first_peer": first_peer, "last_peer": last_peer})
        .select(
            *df.columns,
            "position",
            "first_peer",
            "last_peer",
            "running_total",
            "grand_total"
        )
    )


def _slice_offsets(
    df: DataFrame, rank_by: str, amount_expr: Column, per: Sequence[str]
) -> DataFrame:
    """Return offsets per partition and group. The result scales with the partition count, not the row count."""
    boundary = struct(col(rank_by).alias("value"), col("_id").alias("id"))
    summary = df.groupBy(*per, "_slice").agg(
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
        F.max(boundary).alias("head"),
        F.min(boundary).alias("tail"),
        total(amount_expr).alias("amount"),
    )
    partitions = sorted(summary.collect(), key=lambda row: row.first_id)
    groups = groupby(partitions, key=lambda row: [row[name] for name in per])
    offsets = [offset for _, group in groups for offset in _link_slices(list(group))]

    amount_type = summary.schema["amount"].dataType
    position_fields = dict.fromkeys(
        ["_shift", "_head_start", "_head_end", "_tail_start", "_tail_end"], LONG
    )
    key_schema = summary.select(*per, "_slice").schema
    offsets_schema = schema(
        key_schema,
        **position_fields,
        _total_before=amount_type,
        grand_total=amount_type
    )
    return create_local_dataframe(df.sparkSession, offsets, offsets_schema)


def _link_slices(partitions: list[Row]) -> list[dict]:
    """Compute global offsets and peer boundaries for the consecutive partitions of one ranking.

    A partition's head and tail are its first and last runs of equal values. Only these runs can extend into
    an adjacent partition.
    """
    offsets, rows_before, total_before = [], 0, 0
    grand_total = sum(partition.amount for partition in partitions)
    for partition in partitions:
        id_offset = rows_before + 1 - partition.first_id
        offsets.append(
            partition.asDict()
            | {
                "_shift": id_offset,
                "_total_before": total_before,
                "grand_total": grand_total,
            }
            | {
                "_head_start": partition.first_id + id_offset,
                "_head_end": partition.head.id + id_offset,
            }
            | {
                "_tail_start": partition.tail.id + id_offset,
                "_tail_end": partition.last_id + id_offset,
            }
        )
        rows_before = partition.last_id + id_offset
        total_before = total_before + partition.amount

    boundary_ties = [
        (left, right)
        for left, right in pairwise(offsets)
        if left["tail"].value == right["head"].value
    ]
    for left, right in boundary_ties:
        right["_head_start"] = left[
            "_head_start" if left["head"].value == left["tail"].value else "_tail_start"
        ]
    for left, right in reversed(boundary_ties):
        left["_tail_end"] = right[
            "_tail_end" if right["head"].value == right["tail"].value else "_head_end"
        ]
    return offsets
