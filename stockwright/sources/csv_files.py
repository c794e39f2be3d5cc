"""Read and write CSV datasets in the dialect shared by all jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.sources.folders import create_overwrite_writer

# Use RFC 4180 quoting and preserve whitespace and backslashes so that any string survives a round trip.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV dataset with a header in every file, overwriting any existing dataset."""
    create_overwrite_writer(df, path).options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    line_breaks: bool = True,
    empty_as_null: bool = False
) -> DataFrame:
    """Read a CSV file or dataset, failing on any header or record that does not match ``schema``.

    Empty fields are read as null, as are quoted empty strings if ``empty_as_null`` is set. Pass ``line_breaks=False``
    when no value contains a line break, which lets Spark split a large file across tasks.
    """
    options = {
        **CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": line_breaks,
    }
    if not empty_as_null:
        # Spark only distinguishes empty strings from nulls when nullValue is non-empty.
        options["nullValue"] = "\0"
    return spark.read.schema(schema).options(**options).csv(path)
