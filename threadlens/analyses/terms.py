"""Term and phrase frequency analyses for comments.

Terms are the tokens of the cleaned text, excluding stop words.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    ln,
    pmod,
    size,
    sort_array,
    split,
    substring_index,
    transform,
)

from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote
from threadlens.functions.text import clean_words, split_words
from threadlens.operators.annotations import with_calendar, with_stance
from threadlens.operators.joins import salted_lookup
from threadlens.operators.ranking import top_per_group
from threadlens.operators.records import get_latest_comments
from threadlens.operators.skew import salt, estimate_text_partitions
from threadlens.operators.terms import (
    StopWords,
    is_first_occurrence,
    explode_terms,
    without_stop_words,
)
from threadlens.sources.workspace import materialize

# Tracking this many terms per possible result keeps the sketch error under 7% of the threshold.
TRACKED_PER_RESULT = 45
# Spark's limit on the number of items tracked by a frequent-items sketch.
MAX_TRACKED_TERMS = 1_000_000
# Most phrases are rare, so their counts need many times more memory than the source text.
PHRASE_TEXT_PER_TASK = 8 << 20


def _smoothed_ratio(count: str, other_count: str) -> Column:
    return (col(count) + 1) / (col(other_count) + 1)


def stance_distinctive_terms(
    comments: DataFrame,
    stop_words: StopWords = None,
    vote: KeywordVote = CONFLICT_STANCE,
    n: int = 20,
    min_comments: int = 5,
) -> DataFrame:
    """Return each stance's top ``n`` terms by deduplicated comment count relative to the rest."""
    terms = explode(array_distinct(split_words("clean_text"))).alias("term")
    term_total = F.sum("n_inside").over(Window.partitionBy("term"))
    counts = (
        with_stance(get_latest_comments(comments), vote)
        .select("stance", terms)
        .groupBy("stance", "term")
        .agg(F.count("*").alias("n_inside"))
        .transform(without_stop_words, stop_words)
        .withColumn("n_outside", term_total - col("n_inside"))
        .filter(col("n_inside") >= min_comments)
        .withColumn("ratio", _smoothed_ratio("n_inside", "n_outside"))
    )
    top = top_per_group(counts, ["stance"], [desc("ratio")], "term", n, "term_rank")
    return top.select("stance", "term_rank", "term", "n_inside", "n_outside", "ratio")


def monthly_rising_terms(
    comments: DataFrame,
    stop_words: StopWords = None,
    n: int = 10,
    min_comments: int = 3,
) -> DataFrame:
    """Return each month's top ``n`` terms by month-over-month growth in deduplicated comments."""
    terms = explode(array_distinct(clean_words("text"))).alias("term")
    month_index = col("year") * 12 + col("month")
    prev_month_window = (
        Window.partitionBy("term").orderBy(month_index).rangeBetween(-1, -1)
    )
    rising = (
        get_latest_comments(with_calendar(comments))
        .dropna(subset="year")
        .select("year", "month", terms)
        .groupBy("year", "month", "term")
        .agg(F.count("*").alias("n_comments"))
        .transform(without_stop_words, stop_words)
        .withColumn("n_previous", F.sum("n_comments").over(prev_month_window))
        .fillna(0, "n_previous")
        .filter(
            (col("n_comments") >= min_comments)
            & (col("n_comments") > col("n_previous"))
        )
        .withColumn("growth", _smoothed_ratio("n_comments", "n_previous"))
    )
    top = top_per_group(
        rising, ["year", "month"], [desc("growth")], "term", n, "term_rank"
    )
    return top.select(
        "year", "month", "term_rank", "term", "n_comments", "n_previous", "growth"
    )


def _word_ngrams(words: str, length: int) -> Column:
    """Return all n-grams of ``length`` words as space-separated strings."""

    def build_ngram(word: Column, position: Column) -> Column:
        return concat_ws(
            " ", word, *(get(words, position + i) for i in range(1, length))
        )

    ngram_count = greatest(size(words) - length + 1, lit(0))
    return transform(F.slice(words, 1, ngram_count), build_ngram)


def top_phrases(
    comments: DataFrame,
    stop_words: StopWords = None,
    lengths: Sequence[int] = (2, 3),
    n: int = 100,
) -> DataFrame:
    """Return the top ``n`` phrases of each length by deduplicated comment count.

    Phrases that start or end with a stop word are excluded. The partition count scales with the
    text size, so per-task memory doesn't grow with the corpus.
    """
    n_partitions = estimate_text_partitions(comments, "text", PHRASE_TEXT_PER_TASK)
    partition_id = pmod(F.hash("comment_id"), n_partitions)
    partitioned = comments.withColumn("_part", partition_id).repartitionById(
        n_partitions, "_part"
    )
    words = get_latest_comments(partitioned, "_part").select(
        "_part", clean_words("text").alias("words")
    )
    # Sorting makes a comment's duplicate phrases adjacent, so tasks need no per-comment counts.
    phrases = sort_array(concat(*(_word_ngrams("words", length) for length in lengths)))
    boundary_words = {
        "first": substring_index("term", " ", 1),
        "last": substring_index("term", " ", -1),
    }
    counts = (
        explode_terms(words, phrases, "_part")
        .select("_part", "term", is_first_occurrence().alias("is_first"))
        .withColumns(boundary_words)
        .transform(without_stop_words, stop_words, *boundary_words)
        # Pre-aggregate locally, so even the most frequent phrase shuffles one row per partition.
        .groupBy("_part", col("term").alias("phrase"))
        .agg(
            count_if("is_first").alias("n_comments"),
            F.count("*").alias("n_occurrences"),
        )
        .repartition(n_partitions, "phrase")
        .groupBy("phrase")
        .agg(*(F.sum(count).alias(count) for count in ("n_comments", "n_occurrences")))
        .withColumn("n_words", size(split("phrase", " ")))
    )
    top = top_per_group(
        counts, ["n_words"], [desc("n_comments")], "phrase", n, "phrase_rank"
    )
    return top.select("n_words", "phrase_rank", "phrase", "n_comments", "n_occurrences")


def video_key_terms(
    comments: DataFrame, stop_words: StopWords = None, n: int = 5
) -> DataFrame:
    """Return each video's top ``n`` TF-IDF terms; its deduplicated comments form one document."""
    latest_comments = get_latest_comments(comments)
    counts = materialize(
        latest_comments.select("video_id", explode(clean_words("text")).alias("term"))
        .transform(without_stop_words, stop_words)
        .groupBy("video_id", "term")
        .agg(F.count("*").alias("term_count"))
    )
    n_videos = latest_comments.agg(count_distinct("video_id")).scalar()
    idf = ln((n_videos + 1) / (F.count("*") + 1))
    idf_by_term = counts.groupBy("term").agg(idf.alias("idf"))
    tf_idf = col("term_count") * col("idf")
    weighted = salted_lookup(counts, idf_by_term, ["term"], "left").withColumn(
        "tf_idf", tf_idf
    )
    sort_order = [F.round("tf_idf", 6).desc()]
    top = top_per_group(weighted, ["video_id"], sort_order, "term", n, "term_rank")
    return top.select("video_id", "term_rank", "term", "term_count", "tf_idf")


def frequent_terms(
    comments: DataFrame, stop_words: StopWords = None, min_share: float = 0.0045
) -> DataFrame:
    """Return terms estimated to make up at least ``min_share`` of a year's term occurrences.

    Each task builds one sketch per year, sized by ``min_share``, to avoid shuffling individual
    terms. Sketches are merged in two stages because a year has too many for a single task.
    """
    min_supported_share = TRACKED_PER_RESULT / MAX_TRACKED_TERMS
    if min_share < min_supported_share:
        raise ValueError(
            f"No sketch can hold all terms below a share of {min_supported_share}"
        )
    n_candidates = math.ceil(2 / min_share)
    sketch = expr(
        f"approx_top_k_accumulate(term, {round(TRACKED_PER_RESULT / min_share)})"
    )
    frequent = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {n_candidates})"
    )
    return (
        with_calendar(comments)
        .dropna(subset="year")
        .withColumn("salt", salt())
        .select("year", "salt", explode(clean_words("text")).alias("term"))
        .transform(without_stop_words, stop_words)
        .groupBy("year", "salt")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_terms"))
        .groupBy("year")
        .agg(frequent.alias("frequent"), F.sum("n_terms").alias("year_terms"))
        .select(
            "year", inline("frequent").alias("term", "estimated_count"), "year_terms"
        )
        .filter(col("estimated_count") >= min_share * col("year_terms"))
    )
