"""End-to-end pipeline tests on a corpus seeded with known cases. The insults and credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from stockwright.llm.queries import load_tokenizer, read_table
from stockwright.sources.workspace import materialize
from tests.llm.corpus import make_dataframe, generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CREDENTIAL = "9f2c41d07be5a3886e1c0d94fa7b35c2e8160d4b"
TOXIC_DOC_IDS = set(range(0, 200, 5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        n: generate_text(n, 80) + " wrex idiot wrex" * (n in TOXIC_DOC_IDS)
        for n in range(200)
    }
    texts |= {
        200: texts[1],
        201: texts[2].title(),
        202: None,
        203: "",
        204: generate_text(204, 9000),
    }
    texts |= {
        205: f'{generate_text(205, 50)} token = "{CREDENTIAL}" end',
        206: f"{texts[204]} more",
    }
    sources = [None, "b"] * 75 + ["a"] * 57
    rows = [
        (n, text, None, sources[n], None if text is None else len(text))
        for n, text in texts.items()
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows + rows[151:152]),
        "toxicity",
        "findings",
        "redacted",
        "copies",
    )
    path = tmp_path_factory.mktemp("corpus")
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = make_dataframe(
        spark,
        "doc_id long, toxic int",
        [(n, int(n in TOXIC_DOC_IDS)) for n in range(150)],
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Run the pipeline once and return the materialized output of each stage."""
    stage_outputs = []

    def materialize_and_record(docs):
        stage_outputs.append(materialize(docs))
        return stage_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize", materialize_and_record)
        assert corpus_pipeline.run(spark, folder) is stage_outputs[-1]
    return stage_outputs


def ids(docs):
    return Counter(row.doc_id for row in docs.collect())


def test_removes_only_toxic_documents_and_near_duplicates(outputs):
    non_toxic_ids, deduplicated_ids, redacted_ids = map(ids, outputs[:3])
    assert non_toxic_ids == Counter([*set(range(207)) - TOXIC_DOC_IDS, 151])
    assert (
        non_toxic_ids - deduplicated_ids == Counter([151, 200, 201, 203, 206])
        and redacted_ids == deduplicated_ids
    )


def test_only_the_credential_is_redacted(outputs):
    ((text, n_chars),) = (
        outputs[2].exceptAll(outputs[1]).select("text", "n_chars").collect()
    )
    assert text.endswith('token = "[SECRET]" end') and n_chars == len(text)


def test_mix_upsamples_and_downsamples_and_every_row_is_tokenized(spark, outputs):
    *_, redacted_df, mixed_df, encoded_df = outputs
    assert (
        ids(mixed_df) - ids(redacted_df)
        and ids(redacted_df).keys() - ids(mixed_df).keys()
    )
    decoded_df = encoded_df.select(
        "doc_id", load_tokenizer(spark).decode("token_ids").cast("string")
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (row.doc_id, row.text or "") for row in mixed_df.collect()
    )


def test_stages_preserve_schema_and_handle_empty_input(spark, folder, outputs):
    docs_df = read_table(spark, folder, "documents")
    assert [stage_df.dtypes for stage_df in outputs[:-1]] == [docs_df.dtypes] * 4
    assert outputs[3].select(
        "toxicity", "findings", "redacted", "copies"
    ).distinct().collect() == [("kept",) * 4]
    assert [
        stage(spark, docs_df.limit(0), folder).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
