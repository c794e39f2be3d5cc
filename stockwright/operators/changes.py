"""Applying feeds of whole-row changes, whatever order they arrive in."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stockwright.operators.joins import (
    lookup_join,
    bloom_semi_join,
    split_by_bloom_filter,
    union_by_name,
)
from stockwright.operators.periods import (
    collect_distinct_dates,
    is_in_dates,
    filter_by_dates,
)
from stockwright.sources.schemas import SALES_SCHEMA, SALES_KEY
from stockwright.sources.workspace import materialize


@dataclass(frozen=True)
class ChangeFeed:
    """Rows that replace, add or delete the row with their ``key``. The greatest ``version`` wins."""

    key: Sequence[str]
    version: Sequence[str]

    def unchanged(self, rows: DataFrame) -> DataFrame:
        """Original rows in the shape of the feed, with a null version that loses to every change."""
        return rows.withColumns(
            {"is_deleted": lit(False), **dict.fromkeys(self.version, lit(None))}
        )

    def latest(self, changes: DataFrame) -> DataFrame:
        """The winning row per key. An aggregate, so a key that changes often is thinned before the shuffle."""
        values = [
            name for name in changes.columns if name not in (*self.key, *self.version)
        ]
        winner = F.max(struct(*self.version, *values)).alias("winner")
        return changes.groupBy(*self.key).agg(winner).select(*self.key, "winner.*")

    def winners(self, changes: DataFrame) -> DataFrame:
        """:meth:`latest`, stored so that a join knows its size and spares the other side a shuffle if it can."""
        return materialize(self.latest(changes))

    def newer_than(self, stored: DataFrame, winners: DataFrame) -> DataFrame:
        """The :meth:`winners` that beat all ``stored`` rows of their key, with the best of those as ``replaced``.

        ``stored`` includes deletes, and has a null version where a row was never changed.
        """
        key = list(self.key)
        held = self.latest(stored.join(winners, key, "left_semi"))
        replaced = struct(*[name for name in stored.columns if name not in key]).alias(
            "replaced"
        )
        newer = struct(*self.version) > struct(
            *[col(f"replaced.{name}").alias(name) for name in self.version]
        )
        return winners.join(held.select(*key, replaced), key, "left").where(newer)


SALES_CORRECTIONS = ChangeFeed(key=SALES_KEY, version=("corrected_at", "correction_id"))
CATALOG_UPDATES = ChangeFeed(key=("sku_id",), version=("changed_at", "update_id"))


def apply_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sales as they stand after all corrections. Copies of uncorrected rows stay."""
    winners = SALES_CORRECTIONS.latest(corrections)
    untouched = lookup_join(
        sales.select(SALES_SCHEMA.names),
        winners.select(*SALES_KEY),
        SALES_KEY,
        "left_anti",
        derived=True,
    )
    return untouched.unionByName(
        winners.where("NOT is_deleted").select(SALES_SCHEMA.names)
    )


def find_new_reports(reports: DataFrame, sales: DataFrame) -> DataFrame:
    """The ``reports`` whose date, SKU and site ``sales`` lacks, stored. Only their dates of the sales are read."""
    reports = materialize(reports)
    # Asking first which sales are repeated lets a few reports be broadcast, and spares the sales a shuffle.
    repeated = bloom_semi_join(
        filter_by_dates(sales, collect_distinct_dates(reports)), reports, SALES_KEY
    )
    return materialize(reports.join(repeated, SALES_KEY, "left_anti"))


def exclude_changed_keys(sales: DataFrame, changed: DataFrame) -> DataFrame:
    """Distinct ``sales`` but for the dates, SKUs and sites in ``changed``. Nearly all others skip the join."""
    is_touched = is_in_dates(collect_distinct_dates(changed))
    in_doubt, unchanged = split_by_bloom_filter(
        sales.where(is_touched), changed, SALES_KEY
    )
    return union_by_name(
        [
            sales.where(~is_touched),
            unchanged,
            in_doubt.join(changed, SALES_KEY, "left_anti"),
        ]
    )
