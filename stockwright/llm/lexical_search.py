"""Exact BM25 ranking of a corpus for many query items, such as benchmark questions that may have leaked into it.

Items are broadcast in blocks of bounded size to avoid shuffling document text. One pass counts each block's terms per
document, which gives the corpus statistics. Tasks then search those term counts with a :mod:`dual_tree`. One sixteenth
of the documents is searched first, and the resulting scores let the remaining tasks prune from their first node.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockwright.functions.measures import total
from stockwright.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    from_utf8_buffer,
    text_batch_slices,
    to_numpy,
    to_utf8_buffer,
)
from stockwright.llm.columns import lower_ascii, text_or_empty
from stockwright.llm.dual_tree import DualTreeSearch, MaximaTree, SparseRows
from stockwright.operators.ranking import rank_rows
from stockwright.sources.workspace import (
    materialize,
    create_temp_dir,
    short_lived_scratch,
)

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same rule as a UTF-8 byte lookup table: separators map to a space, and ASCII letters are lowercased.
BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)
FIRST_WAVE_PARTS = 16


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ties are exact. k1 is given in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be between 0 and 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, doc_count: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        return np.floor(
            1000 * np.log((2 * doc_count + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def saturations(
        self,
        term_freqs: np.ndarray,
        lengths: np.ndarray,
        doc_count: int,
        total_terms: int,
    ) -> np.ndarray:
        """Return the length-normalized term frequency saturation, in millionths of the term's weight."""
        length_norms = (
            100 - self.b_percent + self.b_percent * lengths * doc_count // total_terms
        )
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norms)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_terms: int = 2**18,
    tree_terms: int = 2**20,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Ranks start at 1, with ties broken by ascending id, nulls last. Texts are never truncated, only ASCII letters are
    lowercased, and each item's terms are deduplicated. Null and empty texts have no terms, so they never match and are
    excluded from the corpus statistics. Duplicate rows in ``docs`` are ranked as separate documents, while item rows
    sharing an id are merged into one item with the union of their terms. If either input is empty, so is the result.

    The size limits affect only performance, never the result: an item block holds up to ``block_terms`` terms and a
    document tree up to ``tree_terms``, plus the terms of their last row. Each block scans the documents once.
    """
    if min(k, block_terms, tree_terms) < 1:
        raise ValueError("k and both sizes must be at least 1")
    texts = docs.select(col(key).alias("doc_id"), text_or_empty(text).alias("text"))
    term = explode(
        regexp_extract_all(lower_ascii(text_or_empty(item_text)), lit(TERM_PATTERN), 0)
    )
    by_item = items.select(col(item_key).alias("item_id"), term.alias("term")).groupBy(
        "item_id"
    )
    item_terms = materialize(
        by_item.agg(collect_set("term").alias("terms")).withColumn(
            "size", size("terms")
        )
    )
    numbered = rank_rows(item_terms, "size", ["item_id"], amount="size")
    block = floor((col("running_total") - col("size")) / block_terms)
    blocks = materialize(
        numbered.select(
            "item_id", col("position").alias("item"), "terms", block.alias("block")
        )
    )

    temp_dir = create_temp_dir(docs.sparkSession)
    for (block_id,) in blocks.select("block").distinct().collect():
        with short_lived_scratch():
            block_items = (
                blocks.where(col("block") == block_id)
                .select("item", "terms")
                .toArrow()
                .sort_by("item")
            )
            _search_block(texts, block_items, k, scoring, tree_terms).write.parquet(
                f"{temp_dir}/block={block_id}"
            )
    hits = docs.sparkSession.read.schema(
        _schema_with_doc_id(texts, "item long, score long, rank int")
    ).parquet(temp_dir)
    return hits.join(blocks.select("item", "item_id"), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's token count (``length``), vocabulary indices (``terms``) and term frequencies (``uses``)."""
    data, offsets = to_utf8_buffer(texts)
    token_lists = pc.ascii_split_whitespace(
        from_utf8_buffer(BYTE_NORMALIZATION_TABLE[data], offsets)
    )
    tokens = token_lists.flatten()
    token_rows = to_numpy(pc.list_parent_indices(token_lists))
    token_ids = to_numpy(
        pc.index_in(tokens, vocabulary.cast(tokens.type)).fill_null(-1)
    )
    flat_indices, term_freqs = np.unique(
        (token_rows * len(vocabulary) + token_ids)[token_ids >= 0], return_counts=True
    )
    term_rows, terms = np.divmod(flat_indices, len(vocabulary))
    terms_per_doc = np.bincount(term_rows, minlength=len(texts))
    return {
        "length": np.bincount(
            token_rows[to_numpy(pc.binary_length(tokens)) > 0], minlength=len(texts)
        ),
        "terms": to_list_array(terms.astype(np.int32), terms_per_doc),
        "uses": to_list_array(term_freqs.astype(np.int32), terms_per_doc),
    }


def _search_block(
    texts: DataFrame, items: pa.Table, k: int, scoring: Bm25, tree_terms: int
) -> DataFrame:
    """Return the top ``k`` documents for each item in a block of consecutively numbered items."""
    sc = texts.sparkSession.sparkContext
    first_item = items["item"][0].as_py()
    encoded = pc.list_flatten(items["terms"]).combine_chunks().dictionary_encode()
    vocab_size = len(encoded.dictionary)
    item_terms = to_numpy(encoded.indices)
    doc_terms = materialize(_extract_term_counts(texts, encoded.dictionary))

    doc_count, total_terms = doc_terms.agg(
        count_if(col("length") > 0), total("length")
    ).first()
    doc_freq_table = (
        doc_terms.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(items["terms"]).to_numpy())
    item_rows = offsets, item_terms, scoring.weights(doc_freqs, doc_count)[item_terms]

    def build_doc_tree(rows: pa.Table) -> MaximaTree:
        terms_per_doc = pc.list_value_length(rows["terms"]).to_numpy()
        terms, freqs = (
            pc.list_flatten(rows[name]).to_numpy().astype(np.int64)
            for name in ("terms", "uses")
        )
        values = scoring.saturations(
            freqs,
            np.repeat(rows["length"].to_numpy(), terms_per_doc),
            doc_count,
            total_terms,
        )
        return MaximaTree(
            SparseRows(lengths_to_offsets(terms_per_doc), terms, values, vocab_size)
        )

    def find_hits(df: DataFrame, initial_scores: np.ndarray) -> DataFrame:
        item_rows_bc = sc.broadcast(item_rows)
        scores_bc = sc.broadcast(initial_scores)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = DualTreeSearch(
                MaximaTree(SparseRows(*item_rows_bc.value, vocab_size)), scores_bc.value
            )
            for rows in _rebatch_by_terms(batches, tree_terms):
                sorted_rows = rows.sort_by("doc_id")
                item_indices, doc_indices, scores = searcher.run(
                    build_doc_tree(sorted_rows)
                )
                doc_ids = sorted_rows["doc_id"].take(doc_indices).combine_chunks()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "item": first_item + item_indices,
                        "score": scores,
                    }
                )

        return df.where(size("terms") > 0).mapInArrow(
            search, _schema_with_doc_id(texts, "item long, score long")
        )

    in_sample = pmod(xxhash64("doc_id"), lit(FIRST_WAVE_PARTS)) == 0
    seed_hits = materialize(
        _top_k_hits(
            find_hits(doc_terms.where(in_sample), np.zeros((len(items), k), np.int64)),
            k,
        )
    )
    item, rank, score = (
        column.to_numpy()
        for column in seed_hits.select("item", "rank", "score").toArrow().columns
    )
    seed_scores = np.zeros((len(items), k), np.int64)
    seed_scores[item - first_item, rank - 1] = score
    return _top_k_hits(
        seed_hits.drop("rank").unionByName(
            find_hits(doc_terms.where(~in_sample), seed_scores)
        ),
        k,
    )


def _extract_term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_batch_slices(batch["text"])
        ):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **count_terms(chunk["text"], vocabulary_bc.value),
                }
            )

    return texts.mapInArrow(
        vectorize,
        _schema_with_doc_id(texts, "length long, terms array<int>, uses array<int>"),
    )


def _rebatch_by_terms(
    batches: Iterator[pa.RecordBatch], target_terms: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, ending each at the row that brings its term count to at least ``target_terms``."""
    pending, remaining_terms = [], target_terms
    for batch in batches:
        while len(batch):
            cumulative_terms = np.cumsum(
                to_numpy(batch["terms"].value_lengths()), dtype=np.int64
            )
            row_count = min(
                int(np.searchsorted(cumulative_terms, remaining_terms)) + 1, len(batch)
            )
            pending.append(batch[:row_count])
            batch = batch[row_count:]
            remaining_terms = remaining_terms - cumulative_terms[row_count - 1]
            if remaining_terms <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_terms = [], target_terms
    if pending:
        yield pa.Table.from_batches(pending)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    return hits.withColumn("rank", rank).where(col("rank") <= k)


def _schema_with_doc_id(texts: DataFrame, fields_ddl: str) -> StructType:
    return StructType([texts.schema["doc_id"], *StructType.fromDDL(fields_ddl)])
