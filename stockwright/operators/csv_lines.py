"""Parse and validate the raw CSV lines that sites send.

Sites write plain comma-separated fields without quoting. Lines are kept as text and parsed here, so that
a rejected line can be returned to its site unchanged, with a precise rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnull, least, lit, size, split, when

from stockwright.operators.joins import lookup_join
from stockwright.operators.quality import has_negative_units, is_unbalanced
from stockwright.sources.schemas import SALES_SCHEMA, SALES_KEY
from stockwright.sources.workspace import materialize

HEADER_PREFIX = "date,"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMERIC_FIELDS_PATTERN = r"\A[^,]*+,[^,]*+,[^,]*+(?:,(?:-?[0-9]{1,9})?){6}\z"
NUMERIC_COLUMNS = [name for name in SALES_SCHEMA.names if name not in SALES_KEY]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` independently into the sales columns and add the first rejection ``reason``, if any.

    Empty lines and headers are skipped. Empty numeric fields become null, and whitespace is not trimmed.
    Also supports streaming DataFrames.
    """
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(SALES_SCHEMA.names)
    }
    # Check the format before casting: a failed cast is far more expensive than a regex match.
    parsed_fields = {
        "date": when(
            raw_fields["date"].rlike(DATE_PATTERN), raw_fields["date"]
        ).try_cast("date"),
        "sku_id": raw_fields["sku_id"],
        "fc_id": raw_fields["fc_id"],
    }
    for name in NUMERIC_COLUMNS:
        parsed_fields[name] = when(
            col("numeric") & (raw_fields[name] != ""), raw_fields[name]
        ).cast(SALES_SCHEMA[name].dataType)
    reason = (
        when(size("fields") != len(SALES_SCHEMA), "field_count")
        .when(isnull("date"), "bad_date")
        .when((col("sku_id") == "") | (col("fc_id") == ""), "missing_id")
        .when(~col("numeric"), "bad_number")
        .when(has_negative_units(), "negative_units")
        .when(is_unbalanced(), "unbalanced")
    )
    line = col("line")
    return (
        lines.where((line != "") & ~line.startswith(HEADER_PREFIX))
        .select(
            "*",
            split(line, ",").alias("fields"),
            line.rlike(NUMERIC_FIELDS_PATTERN).alias("numeric"),
        )
        .withColumns(parsed_fields)
        .withColumn("reason", reason)
        .drop("fields", "numeric")
    )


def _is_constant(column: str) -> Column:
    """Return an aggregate that checks whether a column is all null or has the same value in every row."""
    non_null_count = count(column)
    return (non_null_count == 0) | (non_null_count == count("*")) & (
        F.min(column) == F.max(column)
    )


def validate_and_count_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`validate_lines` to each file's distinct lines, with their occurrence counts in ``copies``."""
    return materialize(
        validate_lines(
            lines.groupBy("file_name", "line").agg(count("*").alias("copies"))
        )
    )


def reconcile_lines(valid_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid lines into deduplicated sales rows and lines rejected with reason ``conflict``.

    Lines with equal values count once. If lines for the same date, SKU and site differ, all are rejected
    because the correct one cannot be determined.
    """
    is_consistent = least(*map(_is_constant, NUMERIC_COLUMNS)).alias("agreed")
    aggregated = materialize(
        valid_lines.groupBy(*SALES_KEY).agg(
            *[F.max(name).alias(name) for name in NUMERIC_COLUMNS], is_consistent
        )
    )
    conflicts = lookup_join(
        valid_lines,
        aggregated.where("NOT agreed").select(*SALES_KEY),
        SALES_KEY,
        "left_semi",
    )
    return aggregated.where("agreed").select(SALES_SCHEMA.names), conflicts.withColumn(
        "reason", lit("conflict")
    )
