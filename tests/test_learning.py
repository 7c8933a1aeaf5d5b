"""Tests for the ML models, evaluated on held-out rows. Comment texts defined here are synthetic."""

import math
import random
from itertools import product
from statistics import fmean, mode

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    column,
    comment,
    create_df,
    rows,
    sql_rows,
    table,
    create_text_df,
    video,
)
from threadlens.analyses.engagement import COUNTERS
from threadlens.errors import NoTrainingDataError
from threadlens.functions.stance import KeywordVote
from threadlens.models import classifiers, keywords, views
from threadlens.plans import learning
from threadlens.sources.tables import Tables


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    tables = Tables(spark, data_dir)
    return tables.read("video_comments"), tables.read("comment_labels")


@pytest.fixture(scope="module")
def stance(sample):
    return classifiers.train_stance_classifier(*sample)


def test_stance_model_beats_majority_class_baseline(stance):
    labelled_rows = rows(
        stance.results.dropna(), "fold", "hand_stance", "predicted_stance"
    )
    majority_label = mode(label for fold, label, _ in labelled_rows if fold == "train")
    test_rows = [(label, pred) for fold, label, pred in labelled_rows if fold == "test"]
    assert stance.test_quality == pytest.approx(
        fmean(label == pred for label, pred in test_rows)
    )
    assert (
        stance.test_quality
        >= fmean(label == majority_label for label, _ in test_rows) + 0.1
    )


def test_held_out_labels_do_not_leak_into_training(sample, stance):
    comments, labels = sample
    corrupted = when(col("fold") == "test", "Spoiled").otherwise(col("hand_stance"))
    refit = classifiers.train_stance_classifier(
        comments, labels.withColumn("hand_stance", corrupted)
    )
    assert refit.test_quality == 0
    before, after = (
        dict(rows(fit.results, "comment_id", "confidence")) for fit in (stance, refit)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_sentiment_model_ranks_positive_above_negative(sample):
    trained = classifiers.train_sentiment_classifier(*sample)
    test_rows = rows(
        trained.results.filter("fold = 'test'"), "hand_tone", "sentiment_score"
    )
    positive, negative = (
        [s for tone, s in test_rows if tone == t] for t in ("positive", "negative")
    )
    auc = fmean((pos > neg) + (pos == neg) / 2 for pos in positive for neg in negative)
    assert trained.test_quality == pytest.approx(auc)
    assert auc >= 0.75


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (learning.stance_classifier, "hand_stance", 0),
        (learning.learned_sentiment_scores, "hand_tone", -1),
    ],
)
def test_every_edge_case_comment_is_scored_by_text_only(
    spark, odd_dir, capsys, query, label, least
):
    actual = rows(query(spark, odd_dir))
    expected = sql_rows(
        odd_dir,
        f"""SELECT comment_id, fold, {label}, coalesce(text, '')
            FROM current_comments LEFT JOIN comment_labels USING (comment_id)""",
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    scores_by_text = {
        source_row[3]: row[3:] for source_row, row in zip(expected, actual)
    }
    assert [row[3:] for row in actual] == [
        scores_by_text[source_row[3]] for source_row in expected
    ]
    assert all(least <= row[-1] <= 1 for row in actual)
    assert "test" in capsys.readouterr().out


def test_training_succeeds_with_one_label_and_raises_with_none(spark):
    comments = table(
        spark, "video_comments", [comment("a", None), comment("b", "anything")]
    )
    label_record = {"comment_id": "a", "hand_stance": "Neutral", "fold": "train"}
    labels = table(spark, "comment_labels", [label_record])
    trained = classifiers.train_stance_classifier(comments, labels)
    assert (
        rows(trained.results, "predicted_stance", "confidence")
        == [("Neutral", 1.0)] * 2
    )
    assert trained.test_quality is None
    with pytest.raises(NoTrainingDataError, match="hand_tone"):
        classifiers.train_sentiment_classifier(comments, labels)


def test_large_vocabulary_retains_rarest_terms(spark):
    words = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    examples = [(" ".join(words), side) for side in "AB" * 6] + [
        ("yes", "A"),
        ("zed", "B"),
    ] * 9
    train_df = create_df(spark, "text string, side string", examples)
    model = classifiers.TextClassifier.fit(train_df, "side")
    probabilities = dict(
        rows(model.with_probabilities(create_text_df(spark, ["yes", "zed"])))
    )
    assert (
        len(words) > 20_000
        and probabilities["yes"][0] > 0.7
        and probabilities["zed"][1] > 0.7
    )


def test_suggests_terms_used_in_same_context_as_seed_keywords(spark):
    rng = random.Random(2)
    terms_by_side = [
        ["hot tea", "oolong", "sencha", "oolongs"],
        ["coffee", "mocha", "latte"],
    ]
    fillers = [
        first + second for first in "bcdfg" for second in ("ab", "ed", "ig", "om", "ut")
    ]
    texts = [
        "{} give me {} and {} today {}".format(first, *rng.sample(words, 2), last)
        for words in terms_by_side
        for first in fillers
        for last in fillers[:8]
    ]
    comments = table(
        spark, "video_comments", [comment("c", t) for t in [*texts, None, ""]]
    )
    vote = KeywordVote({"Tea": ["hot tea", "oolong"], "Coffee": ["coffee", "unused"]})
    assert rows(keywords.suggest_keywords(comments, vote=vote), "side", "term") == [
        ("Coffee", "latte"),
        ("Coffee", "mocha"),
        ("Tea", "sencha"),
    ]


def test_suggestions_agree_with_unseen_manual_labels(spark, data_dir):
    suggestions = learning.suggest_stance_keywords(spark, data_dir).filter(
        "term_rank <= 4"
    )
    majority_stance_sql = """SELECT term, mode(hand_stance)
                FROM current_terms JOIN comment_labels USING (comment_id) GROUP BY term"""
    actual = set(rows(suggestions, "term", "side"))
    assert len(actual) == 8 and actual <= set(sql_rows(data_dir, majority_stance_sql))


def test_empty_corpus_returns_no_suggestions(spark, empty_dir):
    assert learning.suggest_stance_keywords(spark, empty_dir).isEmpty()


def test_view_model_beats_mean_baseline_and_ignores_held_out_counters(spark, data_dir):
    videos = Tables(spark, data_dir).read("videos")
    actual = rows(views.expected_video_views(videos))
    sql_fragment = "FROM current_videos WHERE view_count > 0 AND year"
    [(mean,)] = sql_rows(data_dir, f"SELECT avg(ln(view_count)) {sql_fragment} < 2025")
    test_rows = sql_rows(
        data_dir, f"SELECT video_id, ln(view_count) {sql_fragment} >= 2025"
    )
    assert {row[0]: row[1] for row in actual} == pytest.approx(dict(test_rows))
    assert fmean(row[3] ** 2 for row in actual) < fmean(
        (row[1] - mean) ** 2 for row in actual
    )

    multiplier = when(col("published_at") >= "2025", 1000).otherwise(1)
    scaled_df = videos.withColumns({name: col(name) * multiplier for name in COUNTERS})
    scaled_rows = rows(views.expected_video_views(scaled_df))
    assert [row[2] for row in scaled_rows] == pytest.approx([row[2] for row in actual])


def test_predicts_views_for_video_with_null_metadata_and_unseen_channel(spark):
    new_video = video("new", channel_id=None, title=None, published_at="2025-03-01")
    actual = views.expected_video_views(
        table(spark, "videos", [video("old", view_count=100), new_video])
    )
    assert column(actual, "expected_log_views") == pytest.approx([math.log(100)])
    with pytest.raises(NoTrainingDataError):
        views.expected_video_views(table(spark, "videos", [new_video]))
