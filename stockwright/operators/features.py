"""Build the weekly feature table used to train the forecast models.

A single window computes eight demand lags per row. All other history features are derived from these lags,
so the same code handles both historical and future weeks. Lags are row-based: a week without sales rows
is skipped, not zero-filled.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    date_add,
    explode,
    ifnull,
    isnotnull,
    isnull,
    lead,
    lit,
    month,
    sqrt,
    struct,
    weekofyear,
    when,
)

from stockwright.functions.dates import WEEK
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.periods import latest_date
from stockwright.operators.ranking import rank_rows
from stockwright.sources.schemas import SKU_WEEK_KEY
from stockwright.sources.workspace import materialize

HISTORY_WEEKS = 8
HOLDOUT_WEEKS = 8
ALL_LAGS = range(1, HISTORY_WEEKS + 1)

LABEL = "demand_units"
# Model inputs, in the order used by models and reports.
FEATURES = [
    "lag_1",
    "lag_2",
    "lag_4",
    "lag_8",
    "roll_mean_4",
    "roll_std_4",
    "roll_mean_8",
    "week_of_year",
    "month",
    "is_promo_week",
    "category_enc",
]
DEMAND_FEATURES = [name for name in FEATURES if name.startswith(("lag_", "roll_"))]
FEATURE_TABLE_COLUMNS = [*SKU_WEEK_KEY, "category", LABEL, *FEATURES]


def lag_features(weekly: DataFrame, lags: Iterable[int] = ALL_LAGS) -> DataFrame:
    """Add ``lag_k``, the SKU's demand k rows earlier, for each k."""
    sku_window = Window.partitionBy("sku_id").orderBy("week_start")
    return weekly.withColumns(
        {f"lag_{k}": F.lag(LABEL, k).over(sku_window) for k in lags}
    )


def rolling_features(lagged: DataFrame) -> DataFrame:
    """Add the mean and sample standard deviation of lags 1-4 and the mean of lags 1-8; null if any input lag is null."""
    lags = [col(f"lag_{k}") for k in ALL_LAGS]
    mean = reduce(add, lags[:4]) / 4
    sum_of_squares = reduce(add, [F.pow(lag - mean, 2) for lag in lags[:4]])
    return lagged.withColumns(
        {
            "roll_mean_4": mean,
            "roll_std_4": sqrt(sum_of_squares / 3),
            "roll_mean_8": reduce(add, lags) / len(lags),
        }
    )


def _with_derived_features(lagged: DataFrame) -> DataFrame:
    calendar_features = {
        "week_of_year": weekofyear("week_start"),
        "month": month("week_start"),
    }
    return rolling_features(lagged).withColumns(calendar_features)


def drop_warmup(lagged: DataFrame) -> DataFrame:
    """Drop each SKU's first eight rows, which are only used to populate lags."""
    return lagged.where(isnotnull(f"lag_{HISTORY_WEEKS}"))


def _rows_with_full_history(weekly: DataFrame, catalog: DataFrame) -> DataFrame:
    return drop_warmup(lag_features(weekly)).join(
        catalog.select("sku_id", "category"), "sku_id"
    )


def history_features(weekly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute all features except the category code for catalog SKUs, keeping only weeks with a full lag history."""
    return _with_derived_features(_rows_with_full_history(weekly, catalog))


def _category_key() -> Column:
    """Return a null-safe join key for the category."""
    return struct(
        isnull("category").alias("missing"), ifnull("category", lit("")).alias("name")
    ).alias("_key")


def encode_category(df: DataFrame) -> DataFrame:
    """Add ``category_enc``, a zero-based index of the categories present, in lexicographic order with null last."""
    join_key = _category_key()
    categories = df.select(join_key).distinct().withColumn("_level", lit(0))
    codes = rank_rows(categories, "_level", ["_key"]).selectExpr(
        "_key", "int(position - 1) AS category_enc"
    )
    return lookup_join(df.select("*", join_key), codes, "_key").drop("_key")


def category_codes(encoded: DataFrame) -> DataFrame:
    """Return the mapping from ``category`` to ``category_enc`` used in the encoded rows."""
    return encoded.select("category", "category_enc").distinct()


def apply_category_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``category_enc`` from an existing :func:`category_codes` mapping, so new categories do not shift the codes.

    All unseen categories share the next unused code.
    """
    code_lookup = codes.select(_category_key(), "category_enc")
    encoded = lookup_join(
        df.select("*", _category_key()), code_lookup, "_key", "left", derived=True
    )
    return encoded.drop("_key").fillna({"category_enc": codes.count()})


def forecast_features(weekly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build ``FEATURE_TABLE_COLUMNS`` and the remaining lags, materializing the lagged rows once for downstream reuse."""
    return _with_derived_features(
        encode_category(materialize(_rows_with_full_history(weekly, catalog)))
    )


def holdout_cutoff(features: DataFrame, weeks: int = HOLDOUT_WEEKS) -> date:
    """Return the last training week when the table's final ``weeks`` are held out. All SKUs share this cutoff."""
    return latest_date(features, "week_start") - weeks * WEEK


def holdout_split(
    features: DataFrame, cutoff: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows, up to and including the ``cutoff`` week, and test rows after it."""
    is_training = col("week_start") <= (cutoff or holdout_cutoff(features))
    return features.where(is_training), features.where(~is_training)


def holdout_profile(features: DataFrame, weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Return row, SKU and week counts and the week range for the ``train`` and ``test`` splits and for ``all`` rows."""
    keys = materialize(features.select(*SKU_WEEK_KEY))
    cutoff = holdout_cutoff(keys, weeks)
    split_name = when(col("week_start") <= cutoff, "train").otherwise("test")
    keys_by_split = keys.withColumn(
        "split_name", explode(array(split_name, lit("all")))
    )
    return keys_by_split.groupBy("split_name", lit(cutoff).alias("cutoff_week")).agg(
        count("*").alias("row_count"),
        countDistinct("sku_id").alias("sku_count"),
        countDistinct("week_start").alias("week_count"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )


def latest_per_sku(weekly: DataFrame) -> DataFrame:
    """Return the latest row for each SKU. Using ``lead`` reuses the sort order of upstream windows."""
    next_week_start = lead("week_start").over(
        Window.partitionBy("sku_id").orderBy("week_start")
    )
    return (
        weekly.withColumn("_following", next_week_start)
        .where("_following IS NULL")
        .drop("_following")
    )


def advance_week(features: DataFrame) -> DataFrame:
    """Shift each row's features forward by one week and drop the label, which is not yet known for that week."""
    source_columns = [LABEL, *[f"lag_{k}" for k in ALL_LAGS]]
    shifted_lags = {f"lag_{k}": col(source_columns[k - 1]) for k in ALL_LAGS}
    return _with_derived_features(
        features.withColumns({**shifted_lags, "week_start": date_add("week_start", 7)})
    ).drop(LABEL)


def next_week_features(features: DataFrame, exact: bool = False) -> DataFrame:
    """Build model inputs for the week after each SKU's latest week, which is recorded in ``from_week``.

    By default, each of the four model lags takes the value of the preceding one, the week number is incremented,
    and all other features are carried forward. With ``exact``, the lag, rolling and calendar features are recomputed.
    """
    latest = latest_per_sku(features).withColumn("from_week", col("week_start"))
    approx_features = {
        "lag_1": col(LABEL),
        "lag_2": col("lag_1"),
        "lag_4": col("lag_2"),
        "lag_8": col("lag_4"),
        "week_of_year": col("week_of_year") % 52 + 1,
    }
    next_week = advance_week(latest) if exact else latest.withColumns(approx_features)
    return next_week.select("sku_id", "category", "from_week", *FEATURES)


def next_week_variants(features: DataFrame) -> DataFrame:
    """Return the approximate and exact :func:`next_week_features` for comparison, labeled by ``variant``."""
    latest = materialize(latest_per_sku(features))
    return union_by_name(
        next_week_features(latest, exact).select(
            "sku_id", lit(name).alias("variant"), "from_week", *FEATURES
        )
        for name, exact in (("carried", False), ("exact", True))
    )
