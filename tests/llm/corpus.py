"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ri tu vel mos hai nen ko sa lin".split(),
    "south": "bo za gue chi ño dé pra xo mu ía".split(),
    "east": "да мир но ве сти ка ро ль пу же".split(),
}
LONG_TEXT = " ".join(f"w{n % 50_021}" for n in range(400_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "123 ?!",
    "😀 é İß 漢字",
    "y" * 20_000,
]


def generate_prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def add_toxic_words(rng: random.Random, text: str) -> str:
    """Insert a few synthetic toxic words that do not appear in any word list."""
    words = text.split()
    for suffix in rng.choices(["ak", "ul", "et", "im", "os"], k=rng.randint(2, 4)):
        words.insert(
            rng.randint(0, len(words)), rng.choice(["grubb", "snarf"]) + suffix
        )
    return " ".join(words)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
