"""Base class and shared helpers for streaming jobs.

Reports can arrive months late and must still be counted, so no job uses a watermark. Fixed-size state per key, such as
a site's latest stock, is kept in Spark's state store. Data that grows with sales volume is written to one plain Parquet
directory per micro-batch. Replays after a restart are idempotent: completed directories are kept, the rest rewritten.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.workspace import materialize, short_lived_scratch

# PySpark starts its callback server lazily, so jobs starting concurrently would race to initialize it.
_query_start_lock = threading.Lock()


class StreamingJob(ABC):
    """Base class for a streaming job that stores its checkpoint and outputs under ``job_dir``."""

    keeps_state: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark, self.folder = spark, job_dir

    def output(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> BatchDirectoryStore:
        return BatchDirectoryStore(
            self.spark, f"{self.folder}/{name}", schema, partition_by
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede :meth:`apply_batch`."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the outputs. After a restart, some outputs may have already committed it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        The query stops after processing all available input, unless ``trigger_interval`` is set, e.g. ``"5 minutes"``.
        """

        @short_lived_scratch()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State is only updated when the batch is evaluated, so force evaluation even if nothing is left to write.
            self.apply_batch(
                materialize(batch_df) if self.keeps_state else batch_df, batch_id
            )

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _query_start_lock:
            return writer.foreachBatch(process_batch).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()


def combine_map_side(
    stream_df: DataFrame, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Pre-aggregate each Arrow batch with ``combine`` before the shuffle, preserving the schema.

    Unlike aggregations, custom stateful operators have no map-side combine and would receive every row of a hot key.
    """
    column_names = stream_df.columns

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine(pa.table(batch)).rename_columns(
                column_names
            ).to_batches()

    return stream_df.mapInArrow(combine_batches, stream_df.schema)
