"""Run the corpus operators with production settings on full tables stored at ``<folder>/<table>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    floor,
    format_string,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from stockwright.llm.bpe import ByteBpe
from stockwright.llm.fill_in_middle import fill_in_middle, restore_text
from stockwright.llm.labelled import is_held_out
from stockwright.llm.lexical_search import rank_documents
from stockwright.llm.mixing import plan_mix
from stockwright.llm.secret_examples import generate_synthetic_findings
from stockwright.llm.secret_scan import SecretScanner
from stockwright.llm.simhash import near_duplicate_groups
from stockwright.llm.toxicity import ToxicityModel
from stockwright.llm.vector_search import MTreeIndex, is_finite
from stockwright.llm.warc import read_warc, write_warc
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import materialize, create_temp_dir

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return ByteBpe.load(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, quantised to steps of 1/64."""
    quantised = transform("embedding", lambda x: floor(x.cast("double") * 64))
    finite_df = read_table(spark, folder, "embeddings").where(
        is_finite(col("embedding"))
    )
    vectors_df = finite_df.withColumn("embedding", quantised)
    neighbours_df = MTreeIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 20 = 0"), 20, skip_own_id=True
    )
    return neighbours_df.withColumn("score", col("score").try_cast("long"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret scan findings as JSON, candidate and secret counts, and redacted text."""
    scanned_df = SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        read_table(spark, folder, "documents"), path="source"
    )
    return scanned_df.select(
        "doc_id",
        size("findings").alias("n_candidates"),
        size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
            "n_secrets"
        ),
        to_json("findings").alias("findings"),
        "redacted",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through temporary WARC files, resolving each revisit record to its original response."""
    archive_dir = create_temp_dir(spark)
    write_warc(read_table(spark, folder, "pages"), archive_dir, min_revisit_bytes=0)
    fields = col("fields")
    records_df = materialize(
        read_warc(spark, archive_dir).select(
            fields["page-id"].cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            col("payload_sha1").alias("payload_digest"),
            "record_type",
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    return responses_df.unionByName(
        lookup_join(revisits_df, originals_df, "response"), allowMissingColumns=True
    ).drop("response")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").where(~is_held_out("doc_id"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored_df = model.score(docs, into="score")
    return scored_df.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return (
        load_tokenizer(spark)
        .encode(read_table(spark, folder, "documents"), round_trip=True)
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of copies and words sampled per document for a mix the same size as the corpus."""
    plan = plan_mix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS, share=1.0, max_repeats=3
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, to help detect test set contamination."""
    return rank_documents(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        10,
    )


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (SELECT true AS is_item, item_id AS id, text FROM benchmark
               UNION ALL SELECT false, doc_id, text FROM documents),
terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL),
held AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS length, count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(DISTINCT id) FROM terms WHERE NOT is_item) AS documents, sum(tf) OVER () AS all_terms
    FROM terms WHERE NOT is_item),
scores AS (
    SELECT asked.id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * held.tf // (1000 * held.tf + 8 * (10 + 90 * length * documents // all_terms))))::BIGINT
           AS score
    FROM terms asked JOIN held USING (term) WHERE is_item GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split, with digests of the output and restored text."""
    return fill_in_middle(
        read_table(spark, folder, "documents"),
        percent=50,
        suffix_first_percent=80,
        seed=42,
    ).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


INFILLING_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens, len(tokens) AS n,
           [('0x' || substr(sha256('42:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(tokens[1:low], ''), '') AS front,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(tokens[high + 1:], ''), '') AS back,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(front)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || front || '<S>' || back || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || back || '<P>' || front || '<M>' || middle ELSE whole END)
           AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
