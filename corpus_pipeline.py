"""Training corpus pipeline: toxicity filtering, near-deduplication, secret redaction, source mixing and tokenization.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the last
preserve the input columns, regardless of their names. Null text is treated as empty but stays null, repeated rows are
treated as ordinary duplicates, and empty input produces empty output. Long texts are never truncated.
Results are deterministic: identical texts are classified identically, deduplication keeps the lowest id, and mixing
breaks ties in document size by id hash. No stage modifies the session configuration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from stockwright.llm.columns import unique_column_name
from stockwright.llm.labelled import is_held_out
from stockwright.llm.mixing import apply_mix, plan_mix
from stockwright.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    load_tokenizer,
    read_table,
)
from stockwright.llm.secret_examples import generate_synthetic_findings
from stockwright.llm.secret_scan import SecretScanner
from stockwright.llm.simhash import drop_near_duplicates
from stockwright.llm.toxicity import ToxicityModel
from stockwright.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, using a model trained on the ``labels`` table."""
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out("doc_id"))
    )
    score_col = unique_column_name(docs, "toxicity")
    return (
        model.score(docs, into=score_col)
        .where(col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars`` for modified texts."""
    findings_col = unique_column_name(docs, "findings")
    redacted_col = unique_column_name(docs, "redacted")
    scanned = SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        docs, path="source", into=(findings_col, redacted_col)
    )
    n_chars = when(col(redacted_col) != col("text"), length(redacted_col)).otherwise(
        col("n_chars")
    )
    return scanned.withColumns({"text": col(redacted_col), "n_chars": n_chars}).drop(
        findings_col, redacted_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so that each source contributes its target share of words."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_repeats=3))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return (
        load_tokenizer(spark)
        .encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
