"""Datasets that grow by one plain Parquet folder per run or micro-batch.

A folder counts once Spark has marked its write with ``_SUCCESS``, and is never changed afterwards. So a stop at any
moment leaves a dataset as it was. What the rows of several folders mean together is up to the job that writes them.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.sizes import repartition_for_write
from stockwright.sources.folders import HadoopPath, create_success_marker_writer
from stockwright.sources.schemas import TEXT, conform_to_schema, schema
from stockwright.sources.workspace import create_local_dataframe


@dataclass(frozen=True)
class BatchDirectoryStore:
    """A dataset stored in ``<path>/batch=<batch_id>-<attempt>`` directories. Supports one writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def finished(self) -> dict[int, str]:
        """Map each committed batch ID to its directory name, in batch order."""
        dir_names = HadoopPath(self.spark, self.path).finished("batch=*")
        return {
            int(name.removeprefix("batch=").partition("-")[0]): name
            for name in dir_names
        }

    def add(
        self, df: DataFrame, batch_id: int | None = None, *, clustered: bool = False
    ) -> None:
        """Write batch ``batch_id`` (by default the next one), skipping it if committed so that replays are idempotent.

        Set ``clustered`` to skip the shuffle when the rows are already clustered by the partition column.
        """
        committed_batches = self.finished()
        batch_id = (
            max(committed_batches, default=-1) + 1 if batch_id is None else batch_id
        )
        if batch_id not in committed_batches:
            df = conform_to_schema(df, self.schema)
            if self.partition_by and not clustered:
                df = repartition_for_write(df, self.partition_by)
            self._write(df, f"{self.path}/batch={batch_id:010d}-{uuid.uuid4().hex[:8]}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all currently committed batches, or only those with an ID less than ``before``."""
        dir_names = [
            name
            for batch_id, name in self.finished().items()
            if before is None or batch_id < before
        ]
        return read_partitions(self.spark, self.path, dir_names, self.schema)

    def read_with_batch(self) -> DataFrame:
        """Read all committed batches, adding a ``batch`` string column that sorts in batch order."""
        return read_partitions(
            self.spark,
            self.path,
            self.finished().values(),
            schema(self.schema, batch=TEXT),
        )

    def read_last(self) -> DataFrame:
        """Read the latest committed batch."""
        return read_partitions(
            self.spark, self.path, [*self.finished().values()][-1:], self.schema
        )

    def _write(self, df: DataFrame, batch_path: str) -> None:
        create_success_marker_writer(df).parquet(
            batch_path, partitionBy=self.partition_by, compression="zstd"
        )


def read_partitions(
    spark: SparkSession,
    base_path: str,
    dir_names: Iterable[str],
    table_schema: StructType,
) -> DataFrame:
    """Read the given subdirectories of ``base_path`` as one table, including partition columns in ``table_schema``."""
    paths = [f"{base_path}/{name}" for name in dir_names]
    if not paths:
        return create_local_dataframe(spark, [], table_schema)
    return (
        spark.read.schema(table_schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(table_schema.names)
    )
