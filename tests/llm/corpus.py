"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.sources.workspace import create_local_dataframe

SYLLABLES = "ba co di fe gu ha ji ko lu ma ne po ra si tu ve".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çødé 😀 漢字 a b\x1cc",
    "nul\x00byte\r\nline",
    "?!",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_dataframe(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    return make_dataframe(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's temporary columns, plus one whose name needs quoting."""
    return df.selectExpr("*", *[f"'kept' AS `{name}`" for name in (*names, "odd.name")])
