"""Suggest new stance keywords by finding terms that are used like the existing ones.

All sides use their slogans in similar phrases, so neighbouring words alone can't assign a term to
a side. Two contexts are therefore used. Message-level co-occurrence shows which side a term is
associated with, and a local context window measures its similarity to that side's keywords.
Both are count-based, so the result is deterministic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    replace,
    split,
    sqrt,
    translate,
    try_divide,
    try_element_at,
)

from threadlens.functions.columns import constant
from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote
from threadlens.functions.text import clean_words
from threadlens.operators.joins import salted_lookup
from threadlens.operators.ranking import top_per_group
from threadlens.operators.terms import StopWords, explode_terms, without_stop_words
from threadlens.sources.workspace import materialize, scratch_folder

CONTEXT_OFFSETS = (-2, -1, 1, 2)
_PHRASE_DELIMITER = "_"


def _as_token(keyword: str) -> str:
    return keyword.replace(" ", _PHRASE_DELIMITER)


def _tokenize_distinct_messages(comments: DataFrame, vote: KeywordVote) -> DataFrame:
    """Return ``side`` and ``tokens`` per message, deduplicated so copy-pasted text counts once.

    A multi-word keyword becomes a single token.
    """
    merged_text = col("message")
    for _, keyword in vote.keywords:
        if " " in keyword:
            merged_text = replace(merged_text, lit(keyword), lit(_as_token(keyword)))
    return (
        comments.select(array_join(clean_words("text"), " ").alias("message"))
        .distinct()
        .withColumn("scores", vote.scores("message"))
        .select(
            vote.winner("scores").alias("side"), split(merged_text, " ").alias("tokens")
        )
    )


def _compute_term_z_scores(
    messages: DataFrame, vote: KeywordVote, scratch: str
) -> DataFrame:
    """Compute ``lean``, the z-score of observed vs. expected message count, per side and term."""
    counts = materialize(
        messages.filter(col("side") != vote.neutral)
        .select("side", explode(array_distinct("tokens")).alias("term"))
        .groupBy("side", "term")
        .agg(count("*").alias("n_messages")),
        scratch,
    )
    side_totals = dict(counts.groupBy("side").sum("n_messages").collect())
    shares = {
        side: total / sum(side_totals.values()) for side, total in side_totals.items()
    }
    share = constant(shares, "map<string,double>")[col("side")]
    expected = F.sum("n_messages").over(Window.partitionBy("term")) * share
    z_score = try_divide(col("n_messages") - expected, sqrt(expected * (1 - share)))
    return counts.withColumn("lean", z_score)


def _extract_context_windows(messages: DataFrame) -> DataFrame:
    """Return one row per ``term`` occurrence, with its context words in ``nearby``."""
    context = array(
        *(get("terms", col("position") + offset) for offset in CONTEXT_OFFSETS)
    )
    return explode_terms(messages, col("tokens")).select(
        "term", context.alias("nearby")
    )


def _compute_context_distributions(
    windows: DataFrame, keys: list[str], output_col: str, scratch: str
) -> DataFrame:
    """Compute the relative frequency of each ``context`` word, grouped by ``keys``."""
    contexts = windows.select(*keys, explode("nearby").alias("context")).dropna()
    counts = materialize(contexts.groupBy(*keys, "context").count(), scratch)
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    share = col("count") / col("total")
    return salted_lookup(counts, totals, keys).select(
        *keys, "context", share.alias(output_col)
    )


def suggest_keywords(
    comments: DataFrame,
    stop_words: StopWords = None,
    vote: KeywordVote = CONFLICT_STANCE,
    n: int = 20,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Rank the top ``n`` terms associated with each side that no existing keyword matches.

    ``similarity``, from 0 to 1, is the Bhattacharyya coefficient between the context distributions
    of the term and of the side's keywords. ``n_messages`` counts the side's messages with the term.
    """
    is_new = array_max(vote.scores(translate("term", _PHRASE_DELIMITER, " "))) == 0
    side_by_token = {_as_token(keyword): side for side, keyword in vote.keywords}
    side = try_element_at(constant(side_by_token, "map<string,string>"), "term")
    similarity = F.round(F.sum(sqrt(col("of_term") * col("of_side"))), 9)

    with scratch_folder(comments.sparkSession) as scratch:
        messages = materialize(_tokenize_distinct_messages(comments, vote), scratch)
        associated_terms = _compute_term_z_scores(messages, vote, scratch).filter(
            (col("lean") >= min_z_score) & is_new
        )
        candidates = materialize(
            without_stop_words(associated_terms, stop_words), scratch
        )

        keyword_windows = (
            _extract_context_windows(messages)
            .withColumn("side", side)
            .dropna(subset="side")
        )
        side_distributions = _compute_context_distributions(
            keyword_windows, ["side"], "of_side", scratch
        )
        candidate_windows = salted_lookup(
            _extract_context_windows(messages), candidates, ["term"]
        )
        term_distributions = _compute_context_distributions(
            candidate_windows, ["side", "term"], "of_term", scratch
        )

        similarities = (
            salted_lookup(term_distributions, side_distributions, ["side", "context"])
            .groupBy("side", "term")
            .agg(similarity.alias("similarity"))
            .join(candidates, ["side", "term"])
        )
        top_terms = top_per_group(
            similarities, ["side"], [desc("similarity")], "term", n, "term_rank"
        )
        columns = ["side", "term_rank", "term", "similarity", "lean", "n_messages"]
        return materialize(top_terms.select(*columns))
