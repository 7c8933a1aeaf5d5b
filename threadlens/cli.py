"""The command line: collect, report, merge a run, follow a stream, or run a named query."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from threadlens.errors import MissingInputError, ScorerError, ThreadlensError
from threadlens.functions.lexicon import DEFAULT_LEXICON
from threadlens.functions.sentiment import Scorer
from threadlens.jobs import collection, merging, report
from threadlens.operators.annotations import LexiconSource
from threadlens.plans.catalog import named_queries
from threadlens.sources import files, schemas
from threadlens.sources.corpus import read_corpus
from threadlens.sources.tables import Tables
from threadlens.streaming import channels, ingest, sessions, trends
from threadlens.streaming.runner import StreamSettings
from threadlens.streaming.sources import read_parquet_stream

# Maps each stream name to its job and the table that defines its input schema.
_STREAMS = {
    "comments": (ingest.ingest_comments, "comment_pages"),
    "stance": (trends.follow_monthly_stance, "video_comments"),
    "sentiment": (trends.follow_daily_sentiment, "video_comments"),
    "channels": (channels.follow_channel_totals, "videos"),
    "activity": (channels.follow_channel_activity, "video_comments"),
    "sessions": (sessions.follow_discussion_sessions, "video_comments"),
}


def _get_spark_session() -> SparkSession:
    """Get or create the session. spark-submit sets the master, resources and shared folder."""
    builder = SparkSession.builder.appName("threadlens").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _build_quotas(options: argparse.Namespace) -> collection.Quotas:
    return collection.Quotas(
        *(getattr(options, quota.name) for quota in fields(collection.Quotas))
    )


def _load_lexicon(options: argparse.Namespace) -> LexiconSource:
    if not options.lexicon:
        return DEFAULT_LEXICON
    return files.read_table(
        _get_spark_session(),
        options.lexicon,
        schemas.TABLE_SCHEMAS["sentiment_lexicon"],
    )


def _load_scorer(options: argparse.Namespace) -> Scorer | None:
    try:
        return pkgutil.resolve_name(options.scorer) if options.scorer else None
    except (ImportError, AttributeError, ValueError) as error:
        raise ScorerError(
            f"The sentiment scorer {options.scorer} is missing: {error}"
        ) from error


def _run_collect(options: argparse.Namespace) -> None:
    raw_pages = Tables(_get_spark_session(), options.pages).raw_pages()
    collection.collect_corpus(raw_pages, options.corpus, _build_quotas(options))


def _run_report(options: argparse.Namespace) -> None:
    report.collect_and_report(
        _get_spark_session(),
        options.corpus,
        options.output,
        run=(
            Tables(_get_spark_session(), options.pages).raw_pages()
            if options.pages
            else None
        ),
        lexicon=_load_lexicon(options),
        quotas=_build_quotas(options),
        resume=options.resume,
        scorer=_load_scorer(options),
    )


def _run_analyze(options: argparse.Namespace) -> None:
    corpus = read_corpus(
        _get_spark_session(), options.videos, options.comments, options.format
    )
    report.write_report(
        corpus, options.output, _load_lexicon(options), scorer=_load_scorer(options)
    )


def _run_merge(options: argparse.Namespace) -> None:
    page_tables = Tables(_get_spark_session(), options.pages)
    merges = [
        ("videos", merging.upsert_videos, "video_pages", "videos"),
        ("comments", merging.upsert_comments, "comment_pages", "video_comments"),
        (
            "monthly_stance",
            merging.refresh_monthly_stance,
            "comment_pages",
            "video_comments",
        ),
    ]
    for name, merge_fn, page_table, table in merges:
        initial = (
            Tables(_get_spark_session(), options.start).read(table)
            if options.start
            else None
        )
        merge_fn(f"{options.output}/{name}", page_tables.read(page_table), initial)


def _run_follow(options: argparse.Namespace) -> None:
    job, table = _STREAMS[options.stream]
    trigger = {"processingTime": options.every} if options.every else None
    settings = StreamSettings(trigger, options.state_partitions)
    job_kwargs = {"folder": options.output, "settings": settings}
    if options.stream == "sentiment":
        job_kwargs["lexicon"] = _load_lexicon(options)
    if options.stream == "activity":
        if not options.videos:
            raise MissingInputError("The activity stream needs --videos")
        job_kwargs["videos"] = files.read_table(
            _get_spark_session(), options.videos, schemas.FETCHED_VIDEO
        )
    input_stream = read_parquet_stream(
        _get_spark_session(), options.landing, schemas.TABLE_SCHEMAS[table]
    )
    job(input_stream, **job_kwargs).final_result().show(truncate=60)


def _run_query(options: argparse.Namespace) -> None:
    result = named_queries()[options.name](_get_spark_session(), options.data)
    if options.output:
        files.write_table(result, options.output, options.format)
    else:
        result.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name:<33}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    corpus_args = argparse.ArgumentParser(add_help=False)
    corpus_args.add_argument(
        "--corpus", required=True, help="folder of the saved corpus"
    )
    for quota in fields(collection.Quotas):
        flag = f"--{quota.name.replace('_', '-')}"
        corpus_args.add_argument(
            flag, type=int, default=quota.default, help="default %(default)s"
        )

    report_args = argparse.ArgumentParser(add_help=False)
    report_args.add_argument(
        "--output", required=True, help="folder for the result tables"
    )
    report_args.add_argument("--lexicon", help="Parquet table of (word, kind, weight)")

    scorer_args = argparse.ArgumentParser(add_help=False, parents=[report_args])
    scorer_args.add_argument(
        "--scorer", help="module:function to score texts in place of a lexicon"
    )

    parser = argparse.ArgumentParser(prog="threadlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    collect_cmd = add_command(
        "collect", _run_collect, "save a corpus from raw pages", corpus_args
    )
    collect_cmd.add_argument(
        "--pages", required=True, help="folder with the three page tables"
    )

    report_cmd = add_command(
        "report",
        _run_report,
        "collect if asked, then analyse",
        corpus_args,
        scorer_args,
    )
    report_cmd.add_argument(
        "--pages", help="first collect from the page tables in this folder"
    )
    report_cmd.add_argument(
        "--resume", action="store_true", help="keep a completely saved corpus"
    )

    analyze_cmd = add_command(
        "analyze", _run_analyze, "analyse video and comment files", scorer_args
    )
    analyze_cmd.add_argument("--videos", required=True, help="file or folder of videos")
    analyze_cmd.add_argument(
        "--comments", required=True, help="file or folder of comments"
    )
    analyze_cmd.add_argument(
        "--format", choices=files.FORMATS, default=files.JSON_ARRAYS
    )

    merge_cmd = add_command(
        "merge", _run_merge, "merge a run into the current records and stance counts"
    )
    merge_cmd.add_argument(
        "--pages", required=True, help="folder with the run's page tables"
    )
    merge_cmd.add_argument(
        "--output", required=True, help="folder of the tables to merge into"
    )
    merge_cmd.add_argument(
        "--start", help="folder with stored tables to begin from, the first time"
    )

    follow_cmd = add_command(
        "follow", _run_follow, "keep a result current as files land", report_args
    )
    follow_cmd.add_argument("stream", choices=_STREAMS)
    follow_cmd.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    follow_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    follow_cmd.add_argument(
        "--state-partitions", type=int, help="fixed for good at the first start"
    )
    follow_cmd.add_argument(
        "--videos", help="Parquet table of videos, for the activity stream"
    )

    query_cmd = add_command("query", _run_query, "run a named query")
    query_cmd.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the command list"
    )
    query_cmd.add_argument(
        "--data", required=True, help="folder with the stored tables"
    )
    query_cmd.add_argument(
        "--output", help="folder for the result, which is otherwise shown"
    )
    query_cmd.add_argument("--format", choices=files.FORMATS, default=files.PARQUET)

    add_command("list", _list_queries, "list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.run(options)
    except ThreadlensError as error:
        print(f"threadlens: {error}", file=sys.stderr)
        return 1
    return 0
