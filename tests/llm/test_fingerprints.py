import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm.fingerprints import (
    ScaledSketcher,
    containment,
    resemblance,
    with_fingerprints,
)

SKETCHER = ScaledSketcher()


def compute_pair_metrics(spark, text_a, text_b, *metrics, sketcher=SKETCHER):
    pair_df = create_df(spark, "a string, b string", [(text_a, text_b)])
    sketches_df = pair_df.select(
        *(sketcher.sketch(col(name)).alias(name) for name in "ab")
    )
    return tuple(
        sketches_df.select(*(metric(col("a"), col("b")) for metric in metrics)).first()
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    text = generate_prose(random.Random(1), 4_000)
    words = text.split()
    full_sketcher = ScaledSketcher(scale=1)
    sketch_cols = (
        sketcher.sketch(col("text")) for sketcher in (full_sketcher, SKETCHER)
    )
    all_hashes, sampled_hashes = (
        create_documents_df(spark, [text]).select(*sketch_cols).first()
    )
    assert len(all_hashes) == len(
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    )
    assert sampled_hashes == [
        value for value in all_hashes if value < SKETCHER.threshold
    ]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def test_estimates_containment_for_very_different_text_lengths(spark):
    excerpt = " ".join(LONG_TEXT.split()[30_000:30_800])
    half_overlap_text = f"{excerpt} {generate_prose(random.Random(2), 800)}"
    containment_score, resemblance_score = compute_pair_metrics(
        spark, excerpt, LONG_TEXT, containment, resemblance
    )
    assert (containment_score, resemblance_score) == (
        1,
        pytest.approx(800 / 50_021, rel=0.3),
    )
    assert compute_pair_metrics(
        spark, half_overlap_text, LONG_TEXT, containment
    ) == pytest.approx((0.5,), abs=0.1)


def test_short_texts_are_compared_exactly(spark):
    words = LONG_TEXT.split()[:40]
    sizes = range(5, 41)
    text_pairs = [
        (" ".join(words[:n]), " ".join([*words[: n - 1], "other"])) for n in sizes
    ]
    pairs_df = create_df(spark, "a string, b string", text_pairs)
    sketches_df = pairs_df.select(
        *(SKETCHER.sketch(col(name)).alias(name) for name in "ab")
    )
    metrics_df = sketches_df.select(
        *(metric(col("a"), col("b")) for metric in (resemblance, containment))
    )
    assert metrics_df.collect() == [
        ((n - 5) / (n - 3), (n - 5) / (n - 4)) for n in sizes
    ]


def test_short_excerpt_containment_is_one_or_null(spark):
    words = LONG_TEXT.split()[:1_000]
    text_pairs = [
        (" ".join(words[n : n + 8]), " ".join(words)) for n in range(0, 400, 10)
    ]
    pairs_df = create_df(spark, "a string, b string", text_pairs)
    sketches_df = pairs_df.select(
        *(SKETCHER.sketch(col(name)).alias(name) for name in "ab")
    )
    rows = sketches_df.select(containment(col("a"), col("b"))).collect()
    assert {row[0] for row in rows} == {1, None}


@pytest.mark.parametrize("words", [3, 600])
def test_merged_sketches_match_sketch_of_shingle_union(spark, words):
    texts = [generate_prose(random.Random(seed), words) for seed in (3, 4)]
    expected = compute_pair_metrics(
        spark, *texts, SKETCHER.merge, sketcher=ScaledSketcher(scale=1)
    )
    assert compute_pair_metrics(spark, *texts, SKETCHER.merge) == expected != ([],)


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "One  two", "one\ntwo "]
    docs = create_df(
        spark, "doc_id long, text string", [(None, text) for text in texts * 2]
    )
    rows = with_fingerprints(
        with_conflicting_columns(docs, "sketch fingerprint")
    ).collect()
    fingerprints = [row.fingerprint for row in rows]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :]
    assert fingerprints[:3] == ["", "", ""] and fingerprints[-1] == fingerprints[-2]
    assert len(set(fingerprints)) == len(texts) - 3
    assert compute_pair_metrics(spark, None, " ", resemblance, containment) == (1, 1)
    assert compute_pair_metrics(spark, "a word", "", resemblance, containment) == (0, 0)
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_query_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    with_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
