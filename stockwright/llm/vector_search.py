"""Exact top-k inner product search on a distributed M-tree.

The root is a bounded sample of rows, each of which routes to the cell of rows nearest to it. Each cell is hash
partitioned by id into shards of bounded size, regardless of duplicate vectors, and each shard is a subtree of pages.
A query first searches one shard of its nearest cell. Its k-th score there is used to prune entire cells and most pages
of the remaining shards. Shards and query blocks are sized in bytes, and vectors are packed for the shuffle, because
each block has to be cogrouped with every shard that it cannot prune.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockwright.llm.batches import to_list_array, batch_slices, to_numpy
from stockwright.llm.columns import long_array, index_range
from stockwright.llm.mtree import (
    DISTANCE_TOLERANCE,
    BestFirstSearch,
    Page,
    TopK,
    bulk_load,
    score_to_distance,
    project_to_sphere,
)
from stockwright.llm.packing import VectorPacking, max_component_bytes
from stockwright.sources.workspace import materialize

PAGE_SCHEMA = (
    "cell int, shard int, page int, ids array<long>, vectors binary, "
    "parent_distances array<double>, radii array<double>, children array<int>"
)
HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Per-task memory budget: one shard as doubles, and one block of packed queries with their hits.
SHARD_BYTES, BLOCK_BYTES = 32 * 2**20, 64 * 2**20
HIT_BYTES, ROW_OVERHEAD_BYTES = 24, 64
# Smaller tables are split into one shard per core, subject to this minimum shard size.
MIN_SHARD_ROWS = 8192
# Limits the query batch size, since each in-flight query needs one queue entry per page.
MAX_QUEUE_ENTRIES = 2**21


@dataclass(frozen=True)
class MTreeIndex:
    """Distributed M-tree. ``pages`` has one row per node; the array fields form the root, with one entry per cell."""

    pages: DataFrame
    routers: np.ndarray
    radii: np.ndarray
    shards: np.ndarray
    longest: float
    packing: VectorPacking

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        shard_rows: int | None = None,
        leaf_rows: int = 128,
        max_cells: int = 1024,
    ) -> Self:
        """Index every row that has an id and a vector of finite components; other rows are skipped.

        Short vectors are zero-padded, duplicate rows are indexed separately, and empty input produces an empty index.
        The size parameters affect performance only, not results. A task holds about ``shard_rows`` vectors, by default
        as many as fit in ``SHARD_BYTES``. Only the root, with at most ``max_cells``, is collected to the driver.
        """
        if min(shard_rows or 1, max_cells) < 1 or leaf_rows < 2:
            raise ValueError(
                "a shard needs room for a row, a leaf for two, and the root for a cell"
            )
        df = _filter_valid_vectors(df, key, vector)
        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
        stats = (
            count("*"),
            F.max(F.size("vector")),
            F.max(norm),
            max_component_bytes("vector"),
        )
        row_count, width, max_norm, component_bytes = df.agg(*stats).first()
        packing, max_norm = VectorPacking(width or 1, component_bytes), max_norm or 1.0
        rows_per_core = max(
            ceil(row_count / df.sparkSession.sparkContext.defaultParallelism),
            MIN_SHARD_ROWS,
        )
        shard_rows = shard_rows or min(
            rows_per_core, ceil(SHARD_BYTES / (8 * packing.width + ROW_OVERHEAD_BYTES))
        )

        sample = df.orderBy(xxhash64("id"), "id").limit(
            min(ceil(row_count / shard_rows), max_cells)
        )
        routers = np.array(
            [row[0] for row in sample.select(packing.fitted("vector")).collect()]
            or [[0.0]]
        )
        packed = df.withColumn("vector", packing.packed("vector"))
        assigned = materialize(
            packed.withColumn("place", _nearest_router(routers, max_norm, packing))
        )
        radii = np.zeros(len(routers))
        shard_counts = np.zeros(len(routers), int)
        for cell, size, radius in (
            assigned.groupBy("place.cell")
            .agg(count("*"), F.max("place.distance"))
            .collect()
        ):
            radii[cell], shard_counts[cell] = radius, ceil(size / shard_rows)

        def build_shard(shard_key: tuple, members: pa.Table) -> pa.Table:
            pages = bulk_load(
                members["id"].to_numpy(),
                packing.unpack(members["vector"]),
                max_norm,
                leaf_rows,
            )
            columns = {
                name: pa.repeat(value, len(pages))
                for name, value in zip(("cell", "shard"), shard_key)
            }
            columns["page"] = np.arange(len(pages), dtype=np.int32)
            serialized = [
                page._replace(vectors=packing.as_bytes(page.vectors)) for page in pages
            ]
            return pa.table(
                columns | dict(zip(Page._fields, map(pa.array, zip(*serialized))))
            )

        members = assigned.select("id", "vector", "place.cell").withColumn(
            "shard", _shard_by_id(shard_counts)
        )
        pages = materialize(
            members.groupBy("cell", "shard").applyInArrow(build_shard, PAGE_SCHEMA)
        )
        return cls(pages, routers, radii, shard_counts, max_norm, packing)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        skip_own_id: bool = False,
        block_rows: int | None = None,
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ranks start at 1 and ties go to the smaller id. Scores of integer-valued vectors are exact up to 2^53.
        Queries are filtered like indexed rows and deduplicated by id, keeping the lexicographically smallest vector.
        A task searches one shard for at most about ``block_rows`` queries, by default sized to fit ``BLOCK_BYTES``.
        """
        if min(k, block_rows or 1) < 1:
            raise ValueError("k and block_rows must be at least 1")
        deduped = materialize(
            _filter_valid_vectors(queries, key, vector)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        packing = VectorPacking(
            self.packing.width, deduped.agg(max_component_bytes("vector")).first()[0]
        )
        block_rows = block_rows or ceil(
            BLOCK_BYTES / (packing.row_bytes + ROW_OVERHEAD_BYTES + k * HIT_BYTES)
        )
        search_shards = partial(
            self._visit,
            packing=packing,
            k=k,
            skip_own_id=skip_own_id,
            block_rows=block_rows,
        )
        initial_probes = materialize(
            deduped.withColumn("vector", packing.packed("vector"))
            .withColumn("cell", get(self._cells_in_reach(lit(-np.inf), packing), 0))
            .withColumn("shard", _shard_by_id(self.shards))
        )
        default_bound = {"floor_score": lit(-np.inf), "floor_id": lit(0).cast("long")}
        initial_hits = materialize(
            search_shards(initial_probes.withColumns(default_bound).dropna())
        )

        worst_hit = F.max(struct((-col("score")).alias("negated"), "vec_id"))
        lower_bounds = initial_hits.groupBy(col("query_id").alias("id")).agg(
            when(count("*") == k, worst_hit).alias("last")
        )
        routed_queries = materialize(
            initial_probes.join(lower_bounds, "id", "left")
            .withColumn(
                "floor_score",
                coalesce(-col("last.negated"), default_bound["floor_score"]),
            )
            .withColumn("floor_id", coalesce("last.vec_id", default_bound["floor_id"]))
            .withColumn("cells", self._cells_in_reach(col("floor_score"), packing))
            .select(
                "id",
                "vector",
                *default_bound,
                "cells",
                struct("cell", "shard").alias("home"),
            )
        )
        remaining_probes = (
            routed_queries.withColumn("cell", explode("cells"))
            .withColumn(
                "shard", explode(index_range(long_array(self.shards)[col("cell")]))
            )
            .where(struct("cell", "shard") != col("home"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        hits = initial_hits.unionByName(search_shards(remaining_probes))
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )

    def _cells_in_reach(self, min_score: Column, packing: VectorPacking) -> Column:
        """Return the cells whose covering ball may contain a vector scoring at least ``min_score``, nearest first."""
        routers = self.routers
        radii = self.radii
        is_nonempty = self.shards > 0
        max_norm = self.longest

        @arrow_udf("array<int>")
        def find_candidate_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            results = []
            for row_slice, queries in _matrix_batches(vectors, routers, packing):
                norms = np.linalg.norm(queries, axis=1, keepdims=True)
                distances = score_to_distance(queries @ routers.T, norms, max_norm)
                radius = (
                    score_to_distance(
                        to_numpy(min_scores[row_slice])[:, None], norms, max_norm
                    )
                    + DISTANCE_TOLERANCE
                )
                order = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
                is_candidate = np.take_along_axis(
                    is_nonempty & (distances - radii <= radius), order, axis=1
                )
                results.append(
                    to_list_array(order[is_candidate], is_candidate.sum(axis=1))
                )
            return pa.concat_arrays(results)

        return find_candidate_cells("vector", min_score)

    def _visit(
        self,
        probes: DataFrame,
        packing: VectorPacking,
        k: int,
        skip_own_id: bool,
        block_rows: int,
    ) -> DataFrame:
        """For each query-shard pair in ``probes``, return the shard's top-k hits above the query's lower bound."""
        page_packing = self.packing
        max_norm = self.longest
        blocks_per_cell = np.zeros(len(self.routers), int)
        for cell, max_probes in (
            probes.groupBy("cell", "shard")
            .count()
            .groupBy("cell")
            .max("count")
            .collect()
        ):
            blocks_per_cell[cell] = ceil(max_probes / block_rows)
        block_count = long_array(blocks_per_cell)[col("cell")]

        def search_batch(pages: list[Page], batch: pa.RecordBatch) -> pa.RecordBatch:
            query_ids = to_numpy(batch["id"])
            queries = packing.unpack(batch["vector"])
            top_k = TopK(to_numpy(batch["floor_score"]), to_numpy(batch["floor_id"]), k)
            BestFirstSearch(
                pages, max_norm, queries, query_ids if skip_own_id else None, top_k
            ).run()
            query_indices, hit_ids, scores = top_k.found()
            return pa.record_batch(
                [query_ids[query_indices], hit_ids, scores], HIT_SCHEMA
            )

        def search_shard(page_table: pa.Table, query_table: pa.Table) -> pa.Table:
            pages = _read_pages(page_table, page_packing)
            batches = (
                query_table.combine_chunks().to_batches(
                    ceil(MAX_QUEUE_ENTRIES / (len(pages) + k))
                )
                if pages
                else []
            )
            return pa.Table.from_batches(
                [search_batch(pages, batch) for batch in batches if len(batch)],
                HIT_SCHEMA,
            )

        group_keys = "cell", "shard", "block"
        replicated_pages = self.pages.withColumn(
            "block", explode(index_range(block_count))
        )
        block = pmod(F.hash("id"), block_count).cast("int").alias("block")
        query_blocks = probes.select(
            "cell", "shard", block, "id", "vector", "floor_score", "floor_id"
        )
        cogrouped = replicated_pages.groupBy(*group_keys).cogroup(
            query_blocks.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(search_shard, from_arrow_schema(HIT_SCHEMA))


def is_finite(vector: Column) -> Column:
    """Return true if the vector has no null, NaN or infinite components."""
    return forall(vector, lambda x: F.abs(x) < np.inf)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    return typed.where(col("id").isNotNull() & is_finite(col("vector")))


def _shard_by_id(shard_counts: np.ndarray) -> Column:
    return pmod(xxhash64("id"), long_array(shard_counts)[col("cell")]).cast("int")


def _nearest_router(
    routers: np.ndarray, max_norm: float, packing: VectorPacking
) -> Column:
    centers = project_to_sphere(routers, max_norm)

    @arrow_udf("cell int, distance double")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        results = []
        for _, matrix in _matrix_batches(vectors, routers, packing):
            points = project_to_sphere(matrix, max_norm)
            cells = (points @ centers.T).argmax(axis=1).astype(np.int32)
            distances = np.linalg.norm(points - centers[cells], axis=1)
            results.append(
                pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])
            )
        return pa.concat_arrays(results)

    return find_nearest_cell("vector")


def _matrix_batches(
    vectors: pa.Array, routers: np.ndarray, packing: VectorPacking
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices and their unpacked vectors, in batches small enough to compare with all routers at once."""
    for row_slice in batch_slices(
        np.full(len(vectors), routers.itemsize * len(routers))
    ):
        yield row_slice, packing.unpack(vectors[row_slice])


def _read_pages(page_table: pa.Table, packing: VectorPacking) -> list[Page]:
    def deserialize(value: pa.Scalar) -> np.ndarray:
        return (
            to_numpy(value.values)
            if isinstance(value, pa.ListScalar)
            else packing.from_bytes(value.as_py())
        )

    sorted_pages = page_table.sort_by("page")
    return list(
        map(Page, *[map(deserialize, sorted_pages[name]) for name in Page._fields])
    )
