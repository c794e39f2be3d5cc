"""Near-duplicate detection with 64-bit SimHash fingerprints (Manku, Jain and Das Sarma, WWW 2007).

When split into b blocks, two fingerprints within Hamming distance d match on at least b - d whole blocks. Each
combination of b - d blocks is used as a join key, so every near-duplicate pair matches on at least one key.
"""

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    to_json,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stockwright.llm.columns import long_array, text_or_empty, index_range
from stockwright.llm.components import connected_components
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import materialize

BITS = 64
SEED = 42
MAX_DISTANCE = 8
SHINGLES_PER_BATCH = 2**16
COMPARISONS_PER_BATCH = 2**16
# Sampling detects buckets that are too large for one task. A tile-sized bucket yields about this many sampled rows.
SAMPLED_PER_TILE = 32
ID_AND_FINGERPRINT = ["id", "fingerprint"]


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(raw: bytes) -> bytes:
        words = raw.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        for hashes in batched(
            map(xxh64_intdigest, shingles, repeat(SEED)), SHINGLES_PER_BATCH
        ):
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(
                -1, BITS
            )
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
            num_shingles = num_shingles + len(hashes)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(raw.as_py()) for raw in texts), np.int64
            )
        )

    return simhash_udf(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its near-duplicate component.

    Empty and null texts share fingerprint 0 and are matched like any other. Duplicate rows are preserved, sharing an
    id does not link dissimilar texts, rows with a null id are dropped, and empty input gives empty output.
    Fingerprints are deduplicated before comparison, so exact duplicates add no candidate pairs.
    """
    grouped_df = _with_representatives(
        docs, key, simhash(text, shingle_words), max_distance
    )
    return grouped_df.select(
        col("id").alias(key),
        "fingerprint",
        coalesce("leader.id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, with all columns. Rows with a null id are kept.

    Rows that share an id are evaluated by their own text, so a repeated row is kept once and no text is dropped just
    because another with the same id is a duplicate. Ties are broken deterministically by row values.
    """
    fingerprint = simhash(text, shingle_words)
    grouped_df = _with_representatives(docs, key, fingerprint, max_distance)
    is_representative = col("leader").isNull() | (
        col("leader") == struct(*ID_AND_FINGERPRINT)
    )
    counts_df = (
        grouped_df.where("leader IS NOT NULL")
        .groupBy(*ID_AND_FINGERPRINT, "leader")
        .count()
    )
    duplicate_ids = materialize(
        counts_df.where(~is_representative | (col("count") > 1)).select("id").distinct()
    )
    deduplicated_df = lookup_join(docs, duplicate_ids.toDF(key), key, "left_anti").to(
        docs.schema
    )

    # Filtering by id is enough unless an id has both kept and dropped rows. Recompute fingerprints only for those ids.
    keys_to_restore = materialize(
        lookup_join(
            grouped_df.where(is_representative).select(ID_AND_FINGERPRINT),
            duplicate_ids,
            "id",
            "left_semi",
        ).distinct()
    )
    if keys_to_restore.isEmpty():
        return deduplicated_df
    candidates_df = materialize(
        lookup_join(
            docs, keys_to_restore.select("id").distinct().toDF(key), key, "left_semi"
        ).to(docs.schema)
    )
    keyed_df = candidates_df.select(
        col(key).alias("id"), fingerprint.alias("fingerprint"), struct("*").alias("row")
    )
    matched_df = lookup_join(
        keyed_df, keys_to_restore, ID_AND_FINGERPRINT, "left_semi", derived=True
    )
    return deduplicated_df.union(
        matched_df.groupBy(ID_AND_FINGERPRINT)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _with_representatives(
    docs: DataFrame, key: str, fingerprint: Column, max_distance: int
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint`` and ``leader``: its group's minimum such pair, null for singletons."""
    valid_df = docs.where(col(key).isNotNull())
    fingerprints_df = materialize(
        valid_df.select(col(key).alias("id"), fingerprint.alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    nodes = distinct_df.withColumn("node", col("fingerprint"))
    roots = connected_components(find_near_duplicate_links(nodes, max_distance))
    components_df = materialize(
        nodes.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .drop("node")
    )
    groups = components_df.groupBy("root").agg(
        F.min(struct(*ID_AND_FINGERPRINT)).alias("leader"),
        F.sum("copies").alias("size"),
    )
    representatives_df = lookup_join(
        components_df, groups.where("size > 1").drop("size"), "root"
    )
    return lookup_join(
        fingerprints_df,
        representatives_df.select("fingerprint", "leader"),
        "fingerprint",
        "left",
    )


def find_near_duplicate_links(
    nodes: DataFrame, max_distance: int, *, join_rows: int = 16, tile_rows: int = 8192
) -> DataFrame:
    """Return edges that span exactly the near-duplicate components of distinct ``fingerprint``, ``node`` rows.

    Buckets of up to ``join_rows`` fingerprints are self-joined. Larger buckets, such as those from big near-duplicate
    groups, are compared in tiles of about twice ``tile_rows`` rows. Each tile emits at most one edge per node.

    Most buckets hold a single fingerprint and are counted and dropped in one shuffle. Heavily skewed buckets skip that
    shuffle and are split by a size estimated from a sample. Sampling affects only partitioning, never the components.
    """
    masks = long_array(block_masks(max_distance, nodes.count()))
    bucket_cols = ["table", "blocks"]
    stride = max(tile_rows // SAMPLED_PER_TILE, 1)
    bucketed_df = nodes.select(
        "node", "fingerprint", posexplode(masks).alias("table", "mask")
    ).select(
        "node",
        "fingerprint",
        "table",
        col("fingerprint").bitwiseAND(col("mask")).alias("blocks"),
    )
    sampled_buckets = bucketed_df.where(
        pmod(F.hash("fingerprint"), lit(stride)) == 0
    ).groupBy(*bucket_cols)
    skewed_buckets = sampled_buckets.agg((count("*") * stride).alias("size")).where(
        col("size") > max(tile_rows // 2, join_rows)
    )
    estimated_df = lookup_join(bucketed_df, skewed_buckets, bucket_cols, "left")
    counted_df = estimated_df.where("size IS NULL").withColumn(
        "size", count("*").over(Window.partitionBy(*bucket_cols))
    )
    candidates_df = materialize(
        counted_df.where("size > 1").unionByName(estimated_df.where("size IS NOT NULL"))
    )

    small_buckets = candidates_df.where(col("size") <= join_rows)
    diff_bits = col("a.fingerprint").bitwiseXOR(col("b.fingerprint"))
    first_shared_table = (
        array_position(
            transform(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), True
        )
        - 1
    )
    self_join_edges = (
        small_buckets.alias("a")
        .join(small_buckets.alias("b"), bucket_cols)
        .where((col("a.node") < col("b.node")) & (bit_count(diff_bits) <= max_distance))
        .where(first_shared_table == col("table"))
        .select(col("a.node").alias("one"), col("b.node").alias("other"))
    )
    large_buckets = candidates_df.where(col("size") > join_rows)
    return self_join_edges.unionByName(
        _links_in_tiles(large_buckets, bucket_cols, max_distance, tile_rows)
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return one signed bit mask per combination of blocks.

    Uses the fewest blocks that give each key enough bits to limit random collisions to about one per fingerprint.
    More blocks mean more keys per fingerprint, but do not change which pairs are found.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the bit distance must be between 0 and {MAX_DISTANCE}")
    for num_blocks in range(max_distance + 1, BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(offset, BITS, num_blocks))
            for offset in range(num_blocks)
        ]
        masks = [
            sum(key_blocks)
            for key_blocks in combinations(blocks, num_blocks - max_distance)
        ]
        if 2 ** min(mask.bit_count() for mask in masks) >= num_fingerprints:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def label_components(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each unsigned fingerprint with the index of the first member of its connected component.

    Each component is traversed from its first member, comparing the frontier only with unvisited fingerprints.
    Memory use is linear, and denser components need fewer pairwise comparisons.
    """
    labels = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    while len(unvisited):
        root = unvisited[0]
        frontier = fingerprints[:1]
        unvisited = unvisited[1:]
        fingerprints = fingerprints[1:]
        while len(frontier) and len(unvisited):
            batch_size = COMPARISONS_PER_BATCH // len(unvisited) + 1
            is_neighbour = (
                np.bitwise_count(frontier[:batch_size, None] ^ fingerprints)
                <= max_distance
            ).any(axis=0)
            frontier = frontier[batch_size:]
            if is_neighbour.any():
                labels[unvisited[is_neighbour]] = root
                frontier = np.concatenate([fingerprints[is_neighbour], frontier])
                fingerprints = fingerprints[~is_neighbour]
                unvisited = unvisited[~is_neighbour]
    return labels


def _links_in_tiles(
    large_buckets: DataFrame, bucket_cols: list[str], max_distance: int, tile_rows: int
) -> DataFrame:
    """Split each bucket into slices, form a tile from each pair of slices, and return each tile's spanning edges."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        labels = label_components(
            tile["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        non_root_indices = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table(
            {
                "one": tile["node"].take(labels[non_root_indices]),
                "other": tile["node"].take(non_root_indices),
            }
        )

    num_slices = ceil(col("size") / tile_rows)
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    node_type = large_buckets.schema["node"].dataType.simpleString()
    return (
        large_buckets.withColumn("other_slice", explode(index_range(num_slices)))
        .withColumns(
            {
                "low": least(slice_id, "other_slice"),
                "high": greatest(slice_id, "other_slice"),
            }
        )
        .where((num_slices == 1) | (col("low") < col("high")))
        .select(*bucket_cols, "low", "high", "node", "fingerprint")
        .groupBy(*bucket_cols, "low", "high")
        .applyInArrow(
            lambda tile: find_spanning_edges(tile.sort_by("node")),
            f"one {node_type}, other {node_type}",
        )
    )
