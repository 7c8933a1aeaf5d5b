"""Queries that run the operators on a directory of tables, each a function of (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from threadlens.errors import MissingInputError
from threadlens.llm.context_mixing import fit_mixing_model, score_by_mixing
from threadlens.llm.impact_search import build_index, quantise, search_index
from threadlens.llm.jaccard import jaccard_components
from threadlens.llm.language import fit_profiles, identify_language
from threadlens.llm.packing import tokenize_and_split, pack_pieces
from threadlens.llm.quality import fit_quality, score_quality
from threadlens.llm.segmentation import load_piece_model, sample_segmentations
from threadlens.llm.tables import in_fold, deduplicate_by_id, read
from threadlens.llm.toxicity import fit_toxicity, score_toxicity
from threadlens.llm.unigram import unigram_scores

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir}/{name}"


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out one of five folds when fitting profiles."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", in_fold(0, 5))
    predictions = identify_language(docs, fit_profiles(docs.filter("not held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their five-word shingles."""
    return jaccard_components(read(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(docs, tokenizer_path, END_ID, by_word=True)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 4,096-token sequences."""
    return packing_manifest(read(spark, data_dir, "documents"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct segmentations of each document, with a round-trip decoding check."""
    model = load_piece_model(spark, resolve_tokenizer_path(PIECE_MODEL))
    return sample_segmentations(read(spark, data_dir, "documents"), model)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, quantised at scale 256."""
    vector = quantise(col("embedding"), 256).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return search_index(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with unigram and context-mixing models, holding out one of seven folds."""
    docs = deduplicate_by_id(read(spark, data_dir, "documents"), "doc_id", "text")
    docs = docs.select("doc_id", in_fold(2, 7).alias("held_out"), "text")
    train_docs = docs.filter("not held_out")
    baseline = unigram_scores(docs, train_docs)
    scored = score_by_mixing(docs, fit_mixing_model(train_docs)).drop("text")
    return scored.join(baseline, "doc_id").select(
        "doc_id", "held_out", *baseline.columns[1:], "score", "bits_per_byte"
    )
