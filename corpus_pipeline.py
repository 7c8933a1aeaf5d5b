"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables. Its
output is written to Parquet and read back as the next stage's ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from threadlens.llm.jaccard import drop_near_duplicates
from threadlens.llm.language import fit_profiles, identify_language
from threadlens.llm.queries import TOXICITY_THRESHOLD, packing_manifest
from threadlens.llm.tables import read
from threadlens.llm.toxicity import fit_toxicity, score_toxicity
from threadlens.sources.workspace import materialize, scratch_folder

# Random letters score about 0.2, while even a few words in a known language score above 0.3.
MIN_LANGUAGE_SCORE = 0.3


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct next to ``text`` so model output can't overwrite them."""
    return docs.select(struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Each row is scored independently on its full text, with null treated as empty. All columns are
    preserved. If there are no toxic training examples, no rows are dropped.
    """
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    scored_df = score_toxicity(_pack_row_with_text(docs), model)
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column.

    Each row is scored independently on its full text, and all columns are preserved. Null texts
    and texts with no letters are dropped. Gibberish with few letters, or a language spelled much
    like a known one, may pass. If no language profile can be fitted, no rows are dropped.
    """
    profiles = fit_profiles(docs)
    min_score = MIN_LANGUAGE_SCORE if profiles.grams else 0
    scored_df = identify_language(_pack_row_with_text(docs), profiles)
    return scored_df.filter(col("score") >= min_score).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group.

    Texts with no words are never treated as duplicates. Rows with a null ID are dropped, and for
    a duplicate ID the row whose text sorts last is used. All columns are preserved.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into 4,096-token sequences and return one row per piece.

    A null or empty text becomes a single EOS token. Null and duplicate IDs are handled as in
    ``drop_duplicates``. Other columns are ignored.
    """
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input gives empty output at every stage."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir, spread=True)
        return materialize(final_stage(spark, docs, sf_dir))
