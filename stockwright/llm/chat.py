"""Turning rows of chat turns into training texts with loss masks, and checking the result by reading it back."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.llm.batches import batch_slices, text_batch_slices, to_numpy
from stockwright.llm.chat_template import ChatTemplate
from stockwright.llm.columns import text_or_empty

PART_COLUMNS = ["id", "part", "is_whole"]
FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: int, end: int>>"
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
DIGESTS_PER_BATCH = 4096


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = 256,
    part_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Each conversation's id, ``part``, formatted ``text`` and ``loss_spans``, in code points from 0, ends excluded.

    A conversation of at most ``part_turns`` turns, numbered from 0 to below that, is one row marked ``is_whole``. Any
    other is spread over the cluster in parts of at most that many; ordered by ``part``, their texts join up. A part
    also ends with the turn that brings it to ``part_bytes``. No turn is cut, so one must format to under 2 GiB.

    Turns are ordered by number, null last, then by role and text. Repeated rows are repeated turns. A null role or
    text is empty, rows without an id are one conversation, and an empty table gives an empty result.
    """
    if min(part_turns, part_bytes) < 1:
        raise ValueError("a part needs room for a turn")
    rows = turns.select(
        col(key).alias("id"),
        coalesce(floor(col(turn) / part_turns), lit(2**63 - 1)).alias("block"),
        struct(
            col(turn).isNull().alias("unnumbered"),
            col(turn).alias("turn"),
            text_or_empty(role).alias("role"),
            text_or_empty(text).alias("text"),
        ).alias("entry"),
    )
    # Turn numbers may repeat, so a block of numbers is cut again by counting its rows and bytes.
    block = Window.partitionBy("id", "block")
    size = octet_length("entry.role") + octet_length("entry.text")
    before = block.orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    turns_before = count("*").over(before)
    bytes_before = zeroifnull(F.sum(size).over(before))
    overflowing = (
        rows.where("block <> 0")
        .selectExpr("id", "0L AS block", "true AS overflows")
        .distinct()
    )
    is_whole = bool_and(
        expr("id IS NOT NULL AND block = 0 AND piece = 0 AND overflows IS NULL")
    ).over(block)
    parts = (
        rows.join(overflowing, ["id", "block"], "left")
        .withColumn(
            "piece", floor(turns_before / part_turns) + floor(bytes_before / part_bytes)
        )
        .withColumn("is_whole", is_whole)
        .groupBy("id", "block", "piece", "is_whole")
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            F.sum(size).alias("bytes"),
        )
        .select(
            "id", struct("block", "piece").alias("part"), "is_whole", "entries", "bytes"
        )
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (
            batch[span]
            for batch in batches
            for span in batch_slices(to_numpy(batch["bytes"]))
        ):
            formatted, spans = template.assemble(some["entries"])
            yield some.select(PART_COLUMNS).append_column(
                "text", formatted
            ).append_column("loss_spans", spans)

    layout = StructType(
        [*parts.select(PART_COLUMNS).schema, *StructType.fromDDL(FORMATTED_SCHEMA)]
    )
    # With a constant flag on each kind of part, a reader that wants only one kind never assembles the other.
    whole, spread = (
        parts.where(col("is_whole") == flag)
        .mapInArrow(assemble, layout)
        .withColumn("is_whole", lit(flag))
        for flag in (True, False)
    )
    return whole.union(spread).withColumnRenamed("id", key)


def digest_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
) -> DataFrame:
    """What a trainer would read from formatted conversations, as one row of counts and digests for each.

    ``turns_sha256`` covers every turn's role and text, each followed by a line break. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Whole conversations are read where they are;
    the parts of the others are brought together and stream through in order.
    """
    parts = formatted.select(
        col(key).alias("id"), "part", "is_whole", "text", "loss_spans"
    )
    layout = StructType([parts.schema["id"], *StructType.fromDDL(DIGEST_SCHEMA)])

    def digest(conversation: Iterable[dict]) -> dict:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in conversation:
            counts["formatted_chars"] += len(part["text"])
            for role, text in template.parse(part["text"]):
                turns.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                trained = template.unescape(part["text"][span["start"] : span["end"]])
                loss.update(trained.encode())
                counts["loss_chars"] += len(trained)
        return counts | {
            "turns_sha256": turns.hexdigest(),
            "loss_sha256": loss.hexdigest(),
        }

    def digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for span in text_batch_slices(batch["text"])
            for row in batch[span].to_pylist()
        )
        digests = (
            {"id": name} | digest(conversation)
            for name, conversation in groupby(rows, itemgetter("id"))
        )
        for some in batched(digests, DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(some, to_arrow_schema(layout))

    in_order = (
        parts.where("NOT is_whole").repartition("id").sortWithinPartitions("id", "part")
    )
    whole, joined_up = (
        rows.mapInArrow(digest_all, layout)
        for rows in (parts.where("is_whole"), in_order)
    )
    return whole.union(joined_up).withColumnRenamed("id", key)
