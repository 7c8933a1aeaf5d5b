"""Tests for per-text stance, sentiment and theme scoring. All texts are synthetic."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.odd_corpus import LEXICON
from tests.support import (
    assert_same_table,
    collect_ordered_rows,
    rows,
    run_sql,
    sql_rows,
    create_text_df,
)
from threadlens.functions.lexicon import DEFAULT_LEXICON, Lexicon
from threadlens.functions.sentiment import (
    external_score,
    sentiment_score,
    word_balance_scorer,
)
from threadlens.functions.stance import KeywordVote, stance_label
from threadlens.functions.text import clean_text
from threadlens.operators import annotations, terms
from threadlens.operators.annotations import with_stance
from threadlens.plans.catalog import named_queries, sql_statements
from threadlens.plans.sentiment import external_sentiment_scores

STANCE_CASES = [
    ("Free Palestine!", [1, 0], "Pro-Palestine"),
    ("We stand with Israel.", [0, 1], "Pro-Israel"),
    ("IDF statement on Gaza", [1, 1], "Neutral"),
    ("Gaza Gaza Gaza: IDF, right to defend", [1, 2], "Pro-Israel"),
    ("midfield", [0, 1], "Pro-Israel"),
    ("I.D.F.", [0, 1], "Pro-Israel"),
    ("#FreePalestine", [0, 0], "Neutral"),
    ("free - palestine", [0, 0], "Neutral"),
    ("not an occupation", [1, 0], "Pro-Palestine"),
    ("", [0, 0], "Neutral"),
    (None, [0, 0], "Neutral"),
]
POLARITY_CASES = {
    "Good report": 0.6,
    "very good": 0.9,
    "very great": 1.0,
    "not good": -0.3,
    "not very bad": 0.45,
    "Terrible, very bad": -0.95,
    "good good bad": 0.2,
    "very not good": -0.3,
    "not very very good": 0.9,
    "Why not. \n Good!": -0.3,
    "good, very": 0.6,
    "report": 0.0,
    "": 0.0,
    None: 0.0,
}


def test_keyword_vote(spark):
    labelled_df = with_stance(create_text_df(spark, [case[0] for case in STANCE_CASES]))
    assert (
        collect_ordered_rows(labelled_df.select("text", "side_scores", "stance"))
        == STANCE_CASES
    )


def test_vote_supports_any_number_of_sides(spark):
    vote = KeywordVote(
        {"Cats": ["cat", "cat", "purr"], "Dogs": ["dog"], "Fish": []}, "Undecided"
    )
    text_df = create_text_df(spark, ["CAT purr dog", "cat dog", "dog", "bird"])
    labels = text_df.select(stance_label("text", vote))
    assert collect_ordered_rows(labels) == [
        ("Cats",),
        ("Undecided",),
        ("Dogs",),
        ("Undecided",),
    ]


def test_vote_supports_hundreds_of_keywords_per_side(spark):
    vote = KeywordVote({"Many": [f"<{i}>" for i in range(600)]})
    assert collect_ordered_rows(
        create_text_df(spark, ["<0> <599> <600>"]).select(vote.scores("text"))
    ) == [([2],)]


def test_single_side_vote_requires_keyword_match(spark):
    label_cols = [
        stance_label("text", KeywordVote(sides)) for sides in ({"Cats": ["cat"]}, {})
    ]
    labels = create_text_df(spark, ["cat", "dog"]).select(*label_cols)
    assert collect_ordered_rows(labels) == [("Cats", "Neutral"), ("Neutral", "Neutral")]


def test_lexicon_score(spark):
    score = sentiment_score(clean_text("text"), Lexicon.from_entries(LEXICON))
    scores = dict(
        collect_ordered_rows(
            create_text_df(spark, POLARITY_CASES).select("text", score)
        )
    )
    assert scores == pytest.approx(POLARITY_CASES)


def test_default_and_empty_lexicons(spark):
    scores = [
        sentiment_score("text", lexicon) for lexicon in (DEFAULT_LEXICON, Lexicon({}))
    ]
    assert collect_ordered_rows(
        create_text_df(spark, ["not awful"]).select(*scores)
    ) == [(0.4, 0.0)]


@pytest.mark.parametrize(
    "name",
    [
        "prepare_comment_text",
        "comment_sentiment",
        "custom_keyword_labels",
        "monthly_theme_share",
        "top_phrases",
        "stream_daily_sentiment",
    ],
)
def test_results_are_unchanged_when_lists_exceed_inline_limit(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(annotations, "MAX_INLINE_WORDS", 2)
    monkeypatch.setattr(annotations, "MAX_INLINE_SUBSTRINGS", 2)
    monkeypatch.setattr(terms, "MAX_INLINE_WORDS", 2)
    expected = run_sql(odd_dir, sql_statements()[name])
    assert_same_table(named_queries()[name](spark, odd_dir), expected)


def test_external_scorer_is_applied_to_every_cleaned_text(spark, odd_dir):
    scorer = word_balance_scorer()
    cleaned_rows = sql_rows(
        odd_dir, "SELECT comment_id, fetched_at, clean_text FROM comment_rows"
    )
    expected = [
        (comment_id, ts, scorer(text or "")) for comment_id, ts, text in cleaned_rows
    ]
    assert rows(external_sentiment_scores(spark, odd_dir)) == expected
    assert len({score for *_, score in expected}) > 3


@pytest.mark.parametrize(
    ("scorer", "message"),
    [
        (lambda text: 1 / 0, "ZeroDivisionError"),
        (lambda text: 2.0, "not a number in"),
        (lambda text: float("nan"), "not a number in"),
        (lambda text: None, "not a number in"),
    ],
)
def test_scorer_exception_or_invalid_score_fails_job(spark, scorer, message):
    with pytest.raises(PythonException, match=message):
        spark.range(1).select(external_score(lit("fine"), scorer)).collect()
