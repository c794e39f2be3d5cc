"""Deduplicate a daily fact table and partition it by date in a single compressed shuffle.

Spark shuffles individual rows at several times their Parquet size, and ``distinct`` followed by a partitioned
write shuffles twice. This module instead packs rows with the same target partition into compressed columnar batches.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from stockwright.sources.schemas import DATE, LONG, schema
from stockwright.sources.workspace import create_local_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 2**19
ROWS_PER_PACK = 2**18
# Parquet dictionary encoding halves a batch of this size. In much smaller batches the footer outweighs the savings.
MIN_PARQUET_ROWS = 2**10


def deduplicate_by_date(
    df: DataFrame, key: Sequence[str] | None = None, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate on ``key`` (all columns by default), taking the maximum of each non-key column.

    The key must include ``date``. Partitions are in date order and hold at most roughly ``task_rows`` rows, so a
    large date spans several partitions. Rows are sorted by key within each partition to minimize storage size.
    """
    key = list(key or df.columns)
    date_counts = df.groupBy("date").count().collect()
    date_counts.sort(key=lambda row: str(row.date))
    *offsets, total_rows = accumulate((count for _, count in date_counts), initial=0)
    if not total_rows:
        return df
    date_offsets = [
        {"_date": day, "_rows": count, "_start": offset}
        for (day, count), offset in zip(date_counts, offsets)
    ]
    offset_lookup = create_local_dataframe(
        df.sparkSession, date_offsets, schema(_date=DATE, _rows=LONG, _start=LONG)
    )
    num_partitions = max(
        math.ceil(total_rows / task_rows),
        min(df.sparkSession.sparkContext.defaultParallelism, len(date_counts)),
    )
    salt = when(col("_rows") > task_rows / 2, pmod(xxhash64(*key), "_rows")).otherwise(
        0
    )
    partition_id = floor((col("_start") + salt) / total_rows * num_partitions).cast(
        "int"
    )
    output_schema = schema(**{field.name: field.dataType for field in df.schema})
    return (
        df.join(broadcast(offset_lookup), col("date").eqNullSafe(col("_date")))
        .select(*df.columns, partition_id.alias("_task"))
        .mapInArrow(partial(_pack_batches, key), "task int, rows binary")
        .repartitionById(num_partitions, "task")
        .mapInArrow(
            partial(_unpack_batches, key, to_arrow_schema(output_schema)), output_schema
        )
    )


def _deduplicate_table(table: pa.Table, key: list[str]) -> pa.Table:
    value_columns = [name for name in table.column_names if name not in key]
    aggregated = table.group_by(key, use_threads=False).aggregate(
        [(name, "max") for name in value_columns]
    )
    return aggregated.rename_columns(
        {f"{name}_max": name for name in value_columns}
    ).select(table.column_names)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_PER_PACK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _pack_batches(
    key: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize rows by target partition, deduplicating map-side so that heavily duplicated rows do not cause skew."""
    for table in _coalesce_batches(batches):
        table = (
            _deduplicate_table(table, [*key, "_task"]).sort_by("_task").combine_chunks()
        )
        partition_runs, (batch,) = (
            pc.run_end_encode(table["_task"].chunk(0)),
            table.drop_columns("_task").to_batches(),
        )
        run_ends = partition_runs.run_ends.to_pylist()
        payloads = [
            _serialize_rows(batch[start:end])
            for start, end in zip([0, *run_ends], run_ends)
        ]
        yield pa.record_batch({"task": partition_runs.values, "rows": payloads})


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    if len(batch) >= MIN_PARQUET_ROWS:
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table(batch),
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()
    uncompressed = batch.serialize()
    return len(uncompressed).to_bytes(8) + pa.compress(
        uncompressed, "zstd", asbytes=True
    )


def _deserialize_rows(payload: bytes, layout: pa.Schema) -> pa.Table:
    if payload.startswith(b"PAR1"):
        return (
            pq.ParquetFile(pa.BufferReader(payload))
            .read(use_threads=False)
            .cast(layout)
        )
    return pa.table(
        pa.ipc.read_record_batch(
            pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), layout
        )
    )


def _unpack_batches(
    key: list[str], layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if tables := [
        _deserialize_rows(payload, layout)
        for batch in batches
        for payload in batch["rows"].to_pylist()
    ]:
        deduplicated = _deduplicate_table(
            pa.concat_tables(tables).combine_chunks(), key
        ).combine_chunks()
        yield from deduplicated.sort_by(
            [(name, "ascending") for name in key]
        ).to_batches(2**14)
