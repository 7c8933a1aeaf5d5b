"""Evaluate the ML queries on held-out rows of the sample tables."""

import zlib

import pandas as pd
import pytest

from threadlens.llm import queries


def join_held_out_rows(result, data_dir, table, fold, num_folds):
    rows = result.toArrow().to_pandas()
    assert len(rows) == len(pd.read_parquet(f"{data_dir}/documents.parquet"))
    fold_ids = rows.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % num_folds)
    assert rows.held_out.equals(fold_ids == fold)
    return rows[rows.held_out].merge(pd.read_parquet(f"{data_dir}/{table}.parquet"))


def test_quality(spark, data_dir):
    rows = join_held_out_rows(
        queries.document_quality(spark, data_dir), data_dir, "labels", 2, 4
    )
    assert (rows.predicted == rows.quality).mean() >= 0.95


def test_toxicity(spark, data_dir):
    rows = join_held_out_rows(
        queries.document_toxicity(spark, data_dir), data_dir, "labels", 0, 5
    )
    assert (rows.predicted == rows.toxic).mean() >= 0.95


def test_languages(spark, data_dir):
    rows = join_held_out_rows(
        queries.document_languages(spark, data_dir), data_dir, "documents", 0, 5
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.99


def test_language_model_scores(spark, data_dir):
    rows = join_held_out_rows(
        queries.language_model_scores(spark, data_dir), data_dir, "documents", 2, 7
    )
    assert rows.bits_per_byte.median() < 2.6
    assert rows.score.corr(rows.base_score) == pytest.approx(1, abs=0.05)
