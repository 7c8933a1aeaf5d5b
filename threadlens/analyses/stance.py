"""Stance distributions, trends over time and keyword attribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    desc_nulls_last,
    lag,
    lit,
    posexplode_outer,
    stddev_pop,
    try_divide,
    when,
    year,
)

from threadlens.functions.columns import digest, count_occurrences, zero_if_null
from threadlens.functions.stance import (
    CONFLICT_STANCE,
    NEUTRAL,
    KeywordVote,
    label_column,
)
from threadlens.functions.text import holds
from threadlens.operators.annotations import with_clean_text, with_month_start
from threadlens.operators.joins import lookup
from threadlens.operators.quantiles import compute_exact_quantiles, histogram
from threadlens.operators.ranking import share_within, top_per_group
from threadlens.operators.records import get_latest_comments, has_author
from threadlens.operators.sequences import with_previous

ABSENT = "Absent"
STANCE_LABELS = tuple(CONFLICT_STANCE.labels)

_NO_MATCH, _INSIDE_WORD, _WHOLE_WORD = 0, 1, 2


def stance_counts(labels: Sequence[str]) -> list[Column]:
    """Return one aggregate expression per label that counts the rows with that stance."""
    return [
        count_if(col("stance") == label).alias(label_column(label)) for label in labels
    ]


def stance_sums(labels: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that roll up ``stance_counts`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in map(label_column, labels)]


def stance_distribution(annotated: DataFrame) -> DataFrame:
    """Return the row ``count`` for each stance present in the data."""
    return annotated.groupBy("stance").count()


def dominant_stance(annotated: DataFrame) -> DataFrame:
    """Return the most frequent stance and its ``count``, breaking ties alphabetically."""
    return stance_distribution(annotated).orderBy(desc("count"), "stance").limit(1)


def monthly_stance_counts(annotated: DataFrame) -> DataFrame:
    """Return the row ``count`` per month and stance; undated rows have a null year and month."""
    return annotated.groupBy("year", "month", "stance").count()


def monthly_stance_pivot(
    annotated: DataFrame, labels: Sequence[str] = STANCE_LABELS
) -> DataFrame:
    """Return one row per month in chronological order, with a count column for each label."""
    monthly_counts = annotated.groupBy("year", "month").agg(*stance_counts(labels))
    output_cols = ["year", "month", "month_start", *map(label_column, labels)]
    return (
        with_month_start(monthly_counts).select(*output_cols).orderBy("year", "month")
    )


def stance_engagement(annotated: DataFrame) -> DataFrame:
    """Aggregate deduplicated comments and their likes by year and stance, with yearly shares."""
    keys = ["year", "stance"]
    latest = get_latest_comments(annotated).withColumn(
        "likes", zero_if_null("like_count")
    )
    like_histogram = histogram(latest, keys, "likes")
    totals = like_histogram.groupBy(*keys).agg(
        F.sum("n").alias("n_comments"),
        F.sum(col("n") * col("value")).alias("total_likes"),
    )
    return lookup(
        totals, compute_exact_quantiles(like_histogram, keys, [50]), keys
    ).select(
        *keys,
        "n_comments",
        "total_likes",
        col("value").alias("median_likes"),
        share_within("n_comments", "year").alias("comment_share"),
        share_within("total_likes", "year").alias("like_share"),
    )


def _match_kind(keyword: str) -> Column:
    # Start the pattern with the keyword so the regex engine can skip ahead to its occurrences.
    is_whole_word = col("clean_text").rlike(
        rf"\Q{keyword}\E(?![a-z])(?<![a-z]\Q{keyword}\E)"
    )
    match_kind = when(is_whole_word, _WHOLE_WORD).otherwise(_INSIDE_WORD)
    return when(holds("clean_text", keyword), match_kind).otherwise(_NO_MATCH)


def stance_keyword_audit(
    comments: DataFrame, vote: KeywordVote = CONFLICT_STANCE
) -> DataFrame:
    """Count each keyword's matching rows, whole-word matches and rows whose label depends on it.

    Rows are first aggregated by match pattern, which has low cardinality. The vote is then
    recomputed on those patterns alone, leaving out one keyword at a time.
    """
    sides, keywords = (lit(list(names)) for names in zip(*vote.keywords))
    match_kinds = array(*(_match_kind(keyword) for _, keyword in vote.keywords))
    position = col("position")

    def predict_label(exclude: Column) -> Column:
        matched_sides = F.filter(
            sides, lambda _, i: (col("kinds")[i] != _NO_MATCH) & (i != exclude)
        )
        return vote.winner(
            array(*(count_occurrences(matched_sides, side) for side in vote.sides))
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    counts = (
        with_clean_text(comments)
        .groupBy(match_kinds.alias("kinds"))
        .count()
        .select("kinds", "count", posexplode_outer("kinds").alias("position", "kind"))
        .groupBy("position")
        .agg(
            count_rows_where(col("kind") != _NO_MATCH).alias("n_matches"),
            count_rows_where(col("kind") == _WHOLE_WORD).alias("n_whole_word"),
            count_rows_where(
                predict_label(exclude=position) != predict_label(exclude=lit(-1))
            ).alias("n_decisive"),
        )
    )
    all_keywords = (
        comments.sparkSession.range(len(vote.keywords))
        .toDF("position")
        .withColumns({"keyword": keywords[position], "side": sides[position]})
    )
    return (
        all_keywords.join(broadcast(counts), "position", "left")
        .drop("position")
        .fillna(0)
    )


def author_stance_changes(
    annotated: DataFrame, vote: KeywordVote = CONFLICT_STANCE
) -> DataFrame:
    """Count authors by year, prior-year stance ("Absent" if no comments) and current stance.

    An author's stance for a year is the side with the most of their deduplicated comments.
    """
    side_counts = array(*(count_if(col("stance") == side) for side in vote.sides))
    author_window = Window.partitionBy("author").orderBy("year")
    is_consecutive = lag("year").over(author_window) == col("year") - 1
    prior_stance = when(is_consecutive, lag("to_stance").over(author_window)).otherwise(
        ABSENT
    )
    return (
        get_latest_comments(annotated)
        .filter(col("year").isNotNull() & has_author())
        .groupBy("author", "year")
        .agg(side_counts.alias("per_side"))
        .select("author", "year", vote.winner("per_side").alias("to_stance"))
        .withColumn("from_stance", prior_stance)
        .groupBy("year", "from_stance", "to_stance")
        .agg(count("*").alias("n_authors"))
    )


def volume_polarization_correlation(
    annotated: DataFrame, neutral_label: str = NEUTRAL
) -> DataFrame:
    """Compute the Pearson correlation of daily deduplicated comment volume and non-neutral share.

    Returns one row per year, plus an overall row with a null year.
    """
    daily_stats = (
        get_latest_comments(annotated)
        .dropna(subset="date")
        .groupBy("date")
        .agg(
            count("*").alias("volume"),
            avg((col("stance") != neutral_label).cast("int")).alias("polarization"),
        )
    )
    volume = col("volume")
    polarization = col("polarization")
    has_variance = (F.min(volume) < F.max(volume)) & (
        F.min(polarization) < F.max(polarization)
    )
    stddev_product = stddev_pop(volume) * stddev_pop(polarization)
    correlation = try_divide(covar_pop(volume, polarization), stddev_product)
    aggs = [
        count("*").alias("n_days"),
        avg("polarization").alias("mean_polarization"),
        when(has_variance, correlation).alias("correlation"),
    ]
    yearly_stats = daily_stats.groupBy(year("date").alias("year")).agg(*aggs)
    return yearly_stats.unionByName(daily_stats.agg(*aggs), allowMissingColumns=True)


def top_comments_per_stance(annotated: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most liked deduplicated comments per month and stance.

    Ranking runs without the text column, which is joined back for the top rows only.
    """
    fetch_keys = ["comment_id", "fetched_at"]
    group_keys = ["year", "month", "stance"]
    dated_comments = get_latest_comments(annotated).dropna(subset="year")
    candidates = dated_comments.select(
        *group_keys, *fetch_keys, "video_id", "like_count"
    )
    by_likes = [desc_nulls_last("like_count")]
    top_comments = top_per_group(
        candidates, group_keys, by_likes, "comment_id", n, "like_rank"
    )
    # Safe to broadcast: there are at most n rows per month and stance.
    with_text = annotated.select(*fetch_keys, "text").join(
        broadcast(top_comments), fetch_keys
    )
    output_cols = [
        *group_keys,
        "like_rank",
        "comment_id",
        "video_id",
        "like_count",
        "text",
    ]
    return with_text.select(*output_cols).distinct()


def comment_edits(annotated: DataFrame) -> DataFrame:
    """Return each fetch in which a comment's text changed, with its previous and new stance."""
    snapshot_cols = ["fetched_at", "digest", "stance"]
    snapshots = (
        annotated.withColumn("digest", digest("text"))
        .select("comment_id", *snapshot_cols)
        .distinct()
    )
    is_edited = col("previous").isNotNull() & ~col("digest").eqNullSafe(
        col("previous.digest")
    )
    return (
        with_previous(
            snapshots, "comment_id", ["fetched_at"], snapshot_cols, keys_like=annotated
        )
        .filter(is_edited)
        .select(
            "comment_id",
            "fetched_at",
            col("previous.fetched_at").alias("previous_fetched_at"),
            col("previous.stance").alias("previous_stance"),
            "stance",
        )
    )
