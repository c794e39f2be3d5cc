"""Readers for the landing directory that receives the sites' CSV files.

Files arrive under their original names. Large files may instead arrive in parts, inside a directory named
``file_name=<name>``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    replace,
    split,
    substr,
    url_decode,
    when,
)

from stockwright.sources.inputs import create_file_stream_reader
from stockwright.sources.schemas import TEXT, schema

RAW_LINE_SCHEMA = schema(line=TEXT)
FILE_PARTITION_PREFIX = "file_name="


def read_landing(
    spark: SparkSession, landing_dir: str, line_sep: str = "\n"
) -> DataFrame:
    """Read every ``line`` of every file along with its ``file_name``. Large files are split across tasks."""
    return _with_file_name(
        spark.read.schema(RAW_LINE_SCHEMA).text(
            landing_dir, lineSep=line_sep, recursiveFileLookup=True
        )
    )


def read_landing_stream(
    spark: SparkSession, landing_dir: str, line_sep: str = "\n"
) -> DataFrame:
    """Stream files as they arrive, with the same output as :func:`read_landing`."""
    return _with_file_name(
        create_file_stream_reader(spark, RAW_LINE_SCHEMA).text(
            landing_dir, lineSep=line_sep, recursiveFileLookup=True
        )
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _with_file_name(lines_df: DataFrame) -> DataFrame:
    path_segments = split(_percent_decode(col("_metadata.file_path")), "/")
    parent_dir = element_at(path_segments, -2)
    partition_value = _percent_decode(
        substr(parent_dir, lit(len(FILE_PARTITION_PREFIX) + 1))
    )
    file_name = when(
        parent_dir.startswith(FILE_PARTITION_PREFIX), partition_value
    ).otherwise(element_at(path_segments, -1))
    return lines_df.select(file_name.alias("file_name"), "line")
