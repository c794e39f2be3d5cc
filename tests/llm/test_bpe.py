import os
import random
import sys
from collections import Counter
from itertools import batched

import pytest

from stockwright.llm.bpe import ByteBpe
from stockwright.llm.queries import load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import build_tiktoken_encoder

# Fragments whose tokenization depends on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "r",
    "e",
    "l",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "1",
    "é",
    "😀",
    "!",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.mark.parametrize("chunk_chars, overlap", [(32768, 256), (40, 16), (8, 8)])
def test_encode_matches_tiktoken_and_round_trips_at_any_chunk_size(
    spark, tokenizer, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    repetitive_texts = [
        "a" * 700,
        " " * 301 + "x",
        "x" + "\n" * 300,
        "'" * 99 + "s",
        "7" * 200 + " " + "ab" * 150,
    ]
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 200)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *repetitive_texts,
        *random_texts,
        generate_text(1, 20_000),
    ]
    encoded_df = tokenizer.encode(
        documents(spark, texts),
        chunk_chars=chunk_chars,
        overlap=overlap,
        round_trip=True,
    )
    actual = sorted(
        encoded_df.withColumn("raw", tokenizer.decode("token_ids")).collect()
    )
    reference_encoder = build_tiktoken_encoder(tokenizer)
    assert [row.token_ids for row in actual] == [
        reference_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert (
        [row.raw for row in actual]
        == [row.decoded for row in actual]
        == [(text or "").encode() for text in texts]
    )


@pytest.mark.parametrize("chunk_chars", [32768, 500])
def test_encode_matches_tiktoken_for_alphanumerics_of_any_unicode_version(
    spark, tokenizer, chunk_chars
):
    # After a letter or digit, 's is a separate pre-token. Any other symbol is grouped with the apostrophe.
    code_points = [
        cp for cp in range(0x80, sys.maxunicode // 4, 11) if not 0xD800 <= cp <= 0xDFFF
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in batch) for batch in batched(code_points, 400)
    ]
    actual = sorted(
        tokenizer.encode(
            documents(spark, texts), chunk_chars=chunk_chars, overlap=32
        ).collect()
    )
    assert [row.token_ids for row in actual] == list(
        map(build_tiktoken_encoder(tokenizer).encode_ordinary, texts)
    )


def test_encode_preserves_duplicate_rows_and_duplicate_or_null_ids(spark, tokenizer):
    long_text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (None, long_text),
        (2, "a"),
        (2, "a"),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows),
        "token_ids",
        "id",
        "origin",
        "copies",
    )
    actual = (
        tokenizer.encode(docs_df, chunk_chars=50, overlap=20)
        .select("doc_id", tokenizer.decode("token_ids"))
        .collect()
    )
    assert Counter((doc_id, raw.decode()) for doc_id, raw in actual) == Counter(rows)
    assert tokenizer.encode(documents(spark, [])).count() == 0


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, tokenizer):
    lead_byte_id = tokenizer.ranks.value[b"\xc3"]
    id_lists = [[lead_byte_id], [], None, [5, None], [5, -1], [50_256], [10**9]]
    actual = (
        make_dataframe(spark, "ids array<int>", [(ids,) for ids in id_lists])
        .select(tokenizer.decode("ids"))
        .collect()
    )
    assert [raw for (raw,) in actual] == [b"\xc3", b"", None, None, None, None, None]


def test_encode_supports_multilingual_vocabulary(spark):
    multilingual_bpe = ByteBpe.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    text = "Привет, 世界! Grüße"
    assert multilingual_bpe.encode(
        documents(spark, [text])
    ).first().token_ids == build_tiktoken_encoder(multilingual_bpe).encode_ordinary(
        text
    )
