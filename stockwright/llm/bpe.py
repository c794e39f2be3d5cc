"""Byte-level BPE encoding and decoding with a vocabulary in tiktoken's rank format.

Text is split into pre-tokens by a regex, and the bytes of each are merged into tokens by rank. Long texts are first
split into overlapping chunks that are pre-tokenized in parallel. A chunk may start inside a pre-token, but the regex
has no lookbehind, so once two adjacent chunks share a boundary, they agree from there on. The chunks are stitched at
these shared boundaries, and the segments between them are also encoded in parallel.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from stockwright.llm.batches import (
    to_list_array,
    batch_slices,
    text_batch_slices,
    to_numpy,
)
from stockwright.llm.columns import let, text_or_empty, index_range
from stockwright.llm.pre_tokens import PreTokenizer, pre_tokenizer

SPACE = regex.compile(r"\s")
# Chunking can create or split a contraction such as 're, so boundaries this close to a chunk's ends are unreliable.
MARGIN = 3
CACHED_PRE_TOKENS = 2**16


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer with a broadcast vocabulary. ``ranks`` maps a token's bytes to its id, which is its merge rank."""

    ranks: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the vocabulary from a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, lines))
            }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"{path} is not a byte-level vocabulary: some single bytes have no rank"
            )
        return cls(spark.sparkContext.broadcast(ranks))

    def encode(
        self,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        chunk_chars: int = 32768,
        overlap: int = 256,
        round_trip: bool = False,
    ) -> DataFrame:
        """Return each row's id, ``token_ids`` and, with ``round_trip``, ``decoded`` bytes. Other columns are dropped.

        Special tokens are encoded as ordinary text, and empty or null text yields no tokens. Duplicate rows and null
        ids are encoded normally, and empty input gives an empty result. Token ids do not depend on the chunk size.
        Texts that fit in one chunk are encoded map-side; only longer ones are shuffled.
        """
        if not 2 * MARGIN < overlap <= chunk_chars:
            raise ValueError(
                f"the overlap must exceed {2 * MARGIN} characters and fit in a chunk"
            )
        texts = docs.select(col(key).alias("id"), text_or_empty(text).alias("text"))
        is_long = length("text") > chunk_chars
        segments = _stitch_chunks(
            _split_overlapping_chunks(texts.where(is_long), chunk_chars, overlap),
            chunk_chars,
            overlap,
        )
        sorted_segments = sort_array(collect_list(struct("stretch", "token_ids")))
        long_texts = (
            self._encode_rows(segments, round_trip=False)
            .groupBy("origin", "copies")
            .agg(flatten(sorted_segments["token_ids"]).alias("token_ids"))
            .select("origin.id", "token_ids", explode(index_range(col("copies"))))
            .withColumn("decoded", self.decode("token_ids"))
        )
        short_texts = self._encode_rows(texts.where(~is_long), round_trip)
        return short_texts.union(
            long_texts.select(short_texts.columns)
        ).withColumnRenamed("id", key)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to concatenated bytes, which may not be valid UTF-8. A null or unknown id gives null."""
        ranks = self.ranks

        @arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode_lists = _make_list_decoder(ranks.value)
            for id_lists in batches:
                yield pa.concat_arrays(
                    [
                        decode_lists(id_lists[row_slice])
                        for row_slice in batch_slices(_lengths(id_lists))
                    ]
                )

        return decoded(
            (col(token_ids) if isinstance(token_ids, str) else token_ids).cast(
                "array<int>"
            )
        )

    def _encode_rows(self, df: DataFrame, round_trip: bool) -> DataFrame:
        """Replace the ``text`` column with ``token_ids``. Round-trip decoding runs here to avoid a second Python worker."""
        ranks, splitter = self.ranks, pre_tokenizer()

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encode_text = _make_text_encoder(ranks.value, splitter)
            decode_lists = _make_list_decoder(ranks.value)
            for sub_batch in (
                batch[row_slice]
                for batch in batches
                for row_slice in text_batch_slices(batch["text"])
            ):
                encoded = [encode_text(text.as_py()) for text in sub_batch["text"]]
                token_ids = to_list_array(
                    np.concatenate(encoded), [len(ids) for ids in encoded]
                )
                result = sub_batch.drop_columns("text").append_column(
                    "token_ids", token_ids
                )
                yield (
                    result.append_column("decoded", decode_lists(token_ids))
                    if round_trip
                    else result
                )

        added_fields = StructType.fromDDL(
            "token_ids array<int>, decoded binary"
            if round_trip
            else "token_ids array<int>"
        )
        return df.mapInArrow(
            encode_batches, StructType([*df.drop("text").schema, *added_fields])
        )


def _make_text_encoder(
    ranks: dict[bytes, int], splitter: PreTokenizer
) -> Callable[[str], np.ndarray]:
    """Return a function that pre-tokenizes text and encodes each pre-token with tiktoken, using an LRU cache."""
    encoding = tiktoken.Encoding(
        "one piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )

    @lru_cache(CACHED_PRE_TOKENS)
    def encode_pre_token(pre_token: str) -> bytes:
        return array("i", encoding.encode_ordinary(pre_token)).tobytes()

    return lambda text: np.frombuffer(
        b"".join(map(encode_pre_token, splitter.split(text))), np.int32
    )


def _make_list_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    # Add a null sentinel after the last id; all out-of-range ids map to it.
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = to_numpy(id_lists.flatten().fill_null(-1)).view(np.uint32)
        token_lists = to_list_array(
            tokens.take(np.minimum(ids, len(tokens) - 1)), _lengths(id_lists)
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    return decode_lists


def _lengths(lists: pa.Array) -> np.ndarray:
    return to_numpy(lists.value_lengths().fill_null(0))


def _split_overlapping_chunks(
    texts: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split texts into numbered chunks across partitions. ``origin`` identifies the source row; duplicates share chunks."""

    def add_overlap(base_chunks: Column) -> Column:
        return transform(
            base_chunks,
            lambda chunk, i: concat_ws(
                "", chunk, left(get(base_chunks, i + 1), lit(overlap))
            ),
        )

    chunks = let(
        regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}"), 0), add_overlap
    )
    return (
        texts.select(
            struct("id", sha2("text", 256).alias("digest")).alias("origin"), "text"
        )
        .select("origin", posexplode(chunks).alias("number", "chunk"))
        .groupBy("origin", "number", "chunk")
        .agg(count("*").alias("copies"))
    )


def _stitch_chunks(chunks: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Stitch chunks into segments, numbered by ``stretch``, that pre-tokenize the same alone as in the full text.

    Adjacent chunks with no shared boundary in their overlap, such as inside a very long word, stay in one segment.
    """
    splitter = pre_tokenizer()

    def find_overlap_boundaries(chunk: str) -> dict[str, list[int]]:
        ends = np.cumsum([len(pre_token) for pre_token in splitter.split(chunk)])
        is_candidate = (
            (ends > MARGIN)
            & (ends < len(chunk) - MARGIN)
            & ((ends < overlap) | (ends >= chunk_chars))
        )
        # How whitespace splits depends on what follows it, so a segment must not end in whitespace.
        valid_ends = [
            end
            for end in ends[is_candidate].tolist()
            if not SPACE.match(chunk, end - 1)
        ]
        head = [end for end in valid_ends if end < overlap]
        return {
            "head": head,
            "tail": [end - chunk_chars for end in valid_ends[len(head) :]],
        }

    @arrow_udf("head array<int>, tail array<int>")
    def boundaries(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}
        )
        return pa.array(
            [find_overlap_boundaries(chunk.as_py()) for chunk in texts], result_type
        )

    chunk_window = Window.partitionBy("origin").orderBy("number")
    shared_boundary = array_min(
        array_intersect(lag("edges.tail").over(chunk_window), "edges.head")
    )
    start = zeroifnull("seam")
    end = chunk_chars + zeroifnull(lead("seam").over(chunk_window))
    trimmed_chunk = struct(
        "number", substring("chunk", start + 1, end - start).alias("text")
    )
    return (
        chunks.withColumn("edges", boundaries("chunk"))
        .withColumn("seam", shared_boundary)
        .select(
            "origin",
            "copies",
            count("seam").over(chunk_window).alias("stretch"),
            trimmed_chunk.alias("owned"),
        )
        .repartition("origin", "stretch")
        .groupBy("origin", "copies", "stretch")
        .agg(array_join(sort_array(collect_list("owned"))["text"], "").alias("text"))
    )
