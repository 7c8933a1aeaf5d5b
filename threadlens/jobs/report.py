"""The main job: build all report tables from a saved corpus or from raw pages."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from threadlens.analyses import channels, quality, stance, trends
from threadlens.concurrency import run_concurrently
from threadlens.errors import ScorerError
from threadlens.functions.dates import month_label
from threadlens.functions.lexicon import DEFAULT_LEXICON
from threadlens.functions.sentiment import Scorer
from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote, label_column
from threadlens.jobs.collection import DEFAULT_QUOTAS, Quotas, collect_corpus
from threadlens.operators.annotations import LexiconSource, annotate_comments
from threadlens.operators.joins import union_batches
from threadlens.sources.corpus import Corpus, CorpusFolder
from threadlens.sources.files import write_table
from threadlens.sources.pages import RawPages
from threadlens.sources.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


def _empty_if_column_missing(df: DataFrame, column: str, analyses: str) -> DataFrame:
    """Return ``df`` if it has ``column``; otherwise warn and return an empty DataFrame with it."""
    if column in df.columns:
        return df
    log.warning("The input has no %s, so the %s are skipped", column, analyses)
    return df.limit(0).withColumn(column, lit(None).cast("string"))


def run_analysis(
    corpus: Corpus,
    lexicon: LexiconSource = DEFAULT_LEXICON,
    vote: KeywordVote = CONFLICT_STANCE,
    scorer: Scorer | None = None,
    scratch: str | None = None,
) -> dict[str, DataFrame]:
    """Return the report tables by name. A skipped analysis produces an empty table.

    Each dataset is parsed, and each comment scored, only once: the tables are built from projections
    without the text columns, materialized in ``scratch`` if given. A ``scorer`` overrides the
    lexicon; if it fails, the analysis aborts before producing any results.
    """
    with_text = _empty_if_column_missing(corpus.comments, "text", "comment analyses")
    scored = annotate_comments(with_text, lexicon, vote, scorer=scorer)
    projections = [
        corpus.videos.drop("title", "description", "tags"),
        scored.select("date", "year", "month", "stance", "sentiment_score"),
    ]
    try:
        tasks = (partial(materialize, df, scratch) for df in projections)
        videos, annotated = run_concurrently(scored.sparkSession, *tasks)
    except PythonException as error:
        if scorer is None:
            raise
        reason = str(error).strip().splitlines()[-1]
        raise ScorerError(f"The sentiment scorer failed: {reason}") from error
    all_comments = annotated if "text" in corpus.comments.columns else corpus.comments
    dated_videos = _empty_if_column_missing(
        videos, "published_at", "monthly video counts"
    )
    return {
        "counts": quality.corpus_counts(videos, all_comments),
        "monthly_videos": trends.monthly_video_counts(dated_videos),
        "stance": stance.stance_distribution(annotated),
        "top_stance": stance.dominant_stance(annotated),
        "monthly_stance": stance.monthly_stance_pivot(annotated, vote.labels),
        "daily_sentiment": trends.daily_sentiment(annotated),
        "top_channels": channels.top_channels(videos),
    }


def write_report(
    corpus: Corpus,
    output_dir: str,
    lexicon: LexiconSource = DEFAULT_LEXICON,
    vote: KeywordVote = CONFLICT_STANCE,
    scorer: Scorer | None = None,
) -> dict[str, DataFrame]:
    """Write each ``run_analysis`` table to its own directory and show the earliest video months.

    Empty tables are written too, so a skipped analysis doesn't leave stale results behind.
    """
    spark = corpus.videos.sparkSession
    with scratch_folder(spark) as scratch:
        results = run_analysis(corpus, lexicon, vote, scorer, scratch)
        writes = [
            partial(write_table, results[name], f"{output_dir}/{name}")
            for name in results
        ]
        written = dict(zip(results, run_concurrently(spark, *writes)))
    trends.first_periods(written["monthly_videos"], ["year", "month"]).show()
    return written


def analyze_corpus(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str,
    lexicon: LexiconSource = DEFAULT_LEXICON,
    vote: KeywordVote = CONFLICT_STANCE,
    scorer: Scorer | None = None,
) -> dict[str, DataFrame]:
    """Run ``write_report`` on the corpus in ``corpus_dir``, which must be fully written."""
    return write_report(
        CorpusFolder(spark, corpus_dir).read(), output_dir, lexicon, vote, scorer
    )


def analyze_with_scorer(
    spark: SparkSession, corpus_dir: str, output_dir: str, scorer: Scorer
) -> dict[str, DataFrame]:
    """Run ``analyze_corpus`` with a required scorer, preventing a silent fallback to the lexicon."""
    if scorer is None:
        raise ScorerError("The sentiment scorer is missing")
    return analyze_corpus(spark, corpus_dir, output_dir, scorer=scorer)


def collect_and_report(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str,
    run: RawPages | None = None,
    lexicon: LexiconSource = DEFAULT_LEXICON,
    vote: KeywordVote = CONFLICT_STANCE,
    quotas: Quotas = DEFAULT_QUOTAS,
    resume: bool = False,
    scorer: Scorer | None = None,
) -> dict[str, DataFrame]:
    """Ingest ``run`` into ``corpus_dir``, if one is given, then analyse the saved corpus.

    With ``resume``, a corpus fully written by an earlier attempt is reused and no pages are read.
    """
    if run is not None and (not resume or CorpusFolder(spark, corpus_dir).problem()):
        collect_corpus(run, corpus_dir, quotas)
    return analyze_corpus(spark, corpus_dir, output_dir, lexicon, vote, scorer)


def to_long_format(
    results: Mapping[str, DataFrame], vote: KeywordVote = CONFLICT_STANCE
) -> DataFrame:
    """Unpivot all report metrics into (section, period, label, value) rows."""
    month = month_label("year", "month")
    day = col("date").cast("string")
    null_str = lit(None).cast("string")
    stance_metrics = [(lit(label), label_column(label)) for label in vote.labels]
    # Maps each section to its period column and a (label, value) pair per metric.
    sections = {
        "counts": (
            null_str,
            [(lit("videos"), "n_videos"), (lit("comments"), "n_comments")],
        ),
        "monthly_videos": (month, [(null_str, "count")]),
        "stance": (null_str, [("stance", "count")]),
        "top_stance": (null_str, [("stance", "count")]),
        "monthly_stance": (month, stance_metrics),
        "daily_sentiment": (day, [(null_str, "sentiment_score")]),
        "top_channels": (null_str, [("channel_title", "total_views")]),
    }

    def unpivot_section(name: str) -> DataFrame:
        period, metrics = sections[name]
        structs = [
            struct(*pair).cast("struct<label: string, value: double>")
            for pair in metrics
        ]
        return results[name].select(lit(name), period, inline(array(*structs)))

    columns = ["section", "period", "label", "value"]
    return union_batches(*(unpivot_section(name).toDF(*columns) for name in sections))
