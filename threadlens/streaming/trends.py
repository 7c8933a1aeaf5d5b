"""Streaming aggregations of comment stance and sentiment trends."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadlens.analyses.stance import monthly_stance_counts
from threadlens.functions.lexicon import DEFAULT_LEXICON, Lexicon
from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote
from threadlens.operators.annotations import (
    LexiconSource,
    inline_if_short,
    with_calendar,
    with_sentiment,
    with_stance,
)
from threadlens.sources.versioned import VersionedTable
from threadlens.streaming.repeats import deduplicate_stream
from threadlens.streaming.runner import (
    AVAILABLE_NOW_SETTINGS,
    StreamingJob,
    StreamSettings,
    commit_once,
    start,
)


def follow_monthly_stance(
    comments: DataFrame,
    folder: str,
    vote: KeywordVote = CONFLICT_STANCE,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingJob:
    """Maintain the row ``count`` per month and stance, including duplicates."""
    counts = monthly_stance_counts(with_calendar(with_stance(comments, vote)))
    keys = ["year", "month", "stance"]
    table = VersionedTable(comments.sparkSession, folder, counts.schema, keys)
    return StreamingJob(
        start(counts, folder, partial(commit_once, table), settings), table.read
    )


def follow_daily_sentiment(
    comments: DataFrame,
    folder: str,
    lexicon: LexiconSource = DEFAULT_LEXICON,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingJob:
    """Maintain daily ``n_records`` and mean ``sentiment_score``, counting each comment fetch once.

    Text is scored before the shuffle, so only keys, dates and scores reach the stateful operator.
    A lexicon large enough to require a join is applied after deduplication instead.
    """
    schema = "date date, n_records bigint, score_sum double, sentiment_score double"
    table = VersionedTable(comments.sparkSession, folder, schema, ["date"])
    lexicon, dedup_keys = inline_if_short(lexicon), ["comment_id", "fetched_at"]
    records = with_calendar(comments).select(*dedup_keys, "date", "text")
    if is_inline := isinstance(lexicon, Lexicon):
        records = with_sentiment(records, lexicon).select(
            *dedup_keys, "date", "sentiment_score"
        )
    deduped_df = deduplicate_stream(records, dedup_keys)

    def upsert_sentiment(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = batch_df if is_inline else with_sentiment(batch_df, lexicon)
        daily_totals = (
            scored_df.selectExpr("date", "1L n_records", "sentiment_score score_sum")
            .unionByName(table.read().drop("sentiment_score"))
            .groupBy("date")
            .agg(
                F.sum("n_records").alias("n_records"),
                F.sum("score_sum").alias("score_sum"),
            )
            .withColumn("sentiment_score", expr("score_sum / n_records"))
        )
        commit_once(table, daily_totals, batch_id)

    query = start(deduped_df, folder, upsert_sentiment, settings, growing_state=True)
    return StreamingJob(query, lambda: table.read().drop("score_sum"))
