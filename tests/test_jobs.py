"""Tests for the collect, report and merge jobs, including reruns and recovery. Data is synthetic."""

import json
from dataclasses import replace
from functools import partial
from statistics import fmean

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    column,
    comment,
    comment_item,
    make_datetime,
    make_page,
    rows,
    run_sql,
    search_item,
    sql_rows,
    table,
    video,
    video_item,
    write_file,
)
from threadlens.cli import main
from threadlens.errors import MissingInputError, ScorerError
from threadlens.functions.sentiment import word_balance_scorer
from threadlens.jobs import collection, merging, purge, report
from threadlens.plans.catalog import named_queries, sql_statements
from threadlens.sources import corpus
from threadlens.sources.corpus import CorpusFolder
from threadlens.sources.filesystem import Location
from threadlens.sources.pages import RawPages
from threadlens.sources.tables import Tables
from threadlens.sources.workspace import generate_folder_path

SMALL_QUOTAS = collection.Quotas(2024, 2024, videos_per_search=2, comments_per_video=2)


class SimulatedInterrupt(Exception):
    pass


def stop(*_):
    raise SimulatedInterrupt


@pytest.fixture(scope="module")
def run(spark) -> RawPages:
    search_pages = [
        make_page(1, [search_item("over quota")], page_no=2),
        make_page(
            2, [search_item("a"), search_item(None), search_item("a"), search_item("b")]
        ),
        make_page(3, [search_item("wrong year")], search_year=2023),
    ]
    video_pages = [
        make_page(
            1,
            [video_item("a", snippet={"title": "new"})],
            fetched_at=make_datetime(days=1),
        ),
        make_page(
            2, [video_item("a", snippet={"title": "old"}), video_item("over quota")]
        ),
    ]
    first_page = [
        comment_item("c1", "Gaza"),
        comment_item("c1", "edited"),
        comment_item(None),
    ]
    comment_pages = [
        make_page(
            1, [comment_item("c2"), comment_item("c3")], "more", video_id="b", page_no=2
        ),
        make_page(2, first_page, "next", video_id="b"),
        make_page(3, video_id="a", http_status=403),
        make_page(4, video_id="wrong year", http_status=500),
    ]
    pages = {
        "search_pages": search_pages,
        "video_pages": video_pages,
        "comment_pages": comment_pages,
    }
    return RawPages(*(table(spark, name, records) for name, records in pages.items()))


def test_collection_enforces_quotas_and_overwrites_previous_output(
    spark, run, tmp_path
):
    collection.collect_corpus(run, str(tmp_path))
    saved = collection.collect_corpus(run, str(tmp_path), SMALL_QUOTAS)
    assert rows(saved.videos, "video_id", "title") == [("a", "new")]
    assert rows(saved.comments, "comment_id", "text") == [
        ("c1", "Gaza"),
        ("c2", "hello"),
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 4


def test_each_page_is_parsed_once_and_no_body_is_shuffled(
    spark, odd_dir, tmp_path, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    collection.collect_corpus(Tables(spark, odd_dir).raw_pages(), str(tmp_path))
    parse_plans = [plan for plan in plans if "body#" in plan]
    assert [(plan.count("FileScan"), "Exchange" in plan) for plan in parse_plans] == [
        (1, False)
    ] * 3


def test_completed_report_cleans_up_shared_workspace(spark, run, tmp_path):
    workspace = Location(spark, generate_folder_path(spark, "any").rpartition("/")[0])
    before = set(workspace.names())
    report.collect_and_report(spark, f"{tmp_path}/corpus", f"{tmp_path}/report", run)
    assert set(workspace.names()) == before


def test_scorer_sets_daily_sentiment_and_failure_preserves_previous_report(
    spark, tmp_path
):
    comments = [comment("a", "Gaza!"), comment("b", "No 1."), comment("c", None)]
    job_args = spark, f"{tmp_path}/corpus", f"{tmp_path}/report"
    datasets = table(spark, "videos", []), table(spark, "video_comments", comments)
    CorpusFolder(*job_args[:2]).save(*datasets)
    results = report.analyze_with_scorer(
        *job_args, {"gaza": 1, "no ": -0.5, "": 0.25}.get
    )
    assert column(results["daily_sentiment"], "sentiment_score") == [0.25]
    assert rows(results["stance"]) == [("Neutral", 2), ("Pro-Palestine", 1)]

    for scorer, message in [
        (None, "is missing"),
        (len, "returned"),
        (float, "failed.*convert"),
    ]:
        with pytest.raises(ScorerError, match=message):
            report.analyze_with_scorer(*job_args, scorer)
    assert column(results["daily_sentiment"], "sentiment_score") == [0.25]

    path_args = [f"--corpus={job_args[1]}", f"--output={job_args[2]}"]
    assert main(["report", *path_args, "--scorer=nowhere:score"]) == 1
    assert main(["report", *path_args, "--scorer=builtins:str.isalpha"]) == 0
    assert column(
        spark.read.parquet(f"{job_args[2]}/daily_sentiment"), "sentiment_score"
    ) == [1 / 3]


def test_fetch_plan_lists_only_incomplete_videos(spark, run, tmp_path):
    states = collection.plan_comment_fetches(run.search, run.comments, str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path))) == [
        ("b", 3, "resume", "more"),
        ("over quota", 0, "not_started", None),
        ("wrong year", 0, "failed", None),
    ]
    assert ("a", 0, "disabled", None) in rows(states)
    states_at_quota = collection.comment_fetch_states(run.search, run.comments, quota=3)
    assert ("b", 3, "complete", None) in rows(states_at_quota)


def test_report_resumes_from_saved_corpus(spark, run, tmp_path, monkeypatch):
    job_args = spark, str(tmp_path / "corpus"), str(tmp_path / "report")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(report, "write_report", stop)
        report.collect_and_report(*job_args, run, quotas=SMALL_QUOTAS, resume=True)

    unreadable_pages = replace(run, search=None, videos=None, comments=None)
    results = report.collect_and_report(*job_args, unreadable_pages, resume=True)
    resumed_rows = rows(report.to_long_format(results))
    assert resumed_rows[:2] == [
        ("counts", None, "comments", 2),
        ("counts", None, "videos", 1),
    ]
    assert (
        rows(report.to_long_format(report.collect_and_report(*job_args)))
        == resumed_rows
    )


def test_partially_written_corpus_is_rejected(spark, tmp_path, monkeypatch):
    folder = CorpusFolder(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="videos is missing"):
        folder.read()
    (tmp_path / "videos").mkdir()
    with pytest.raises(MissingInputError, match="only partly written"):
        folder.read()

    datasets = table(spark, "videos", [video("v")]), table(
        spark, "video_comments", [comment("c")]
    )
    folder.save(*datasets)
    assert folder.problem() is None
    monkeypatch.setattr(corpus, "write_table", stop)
    with pytest.raises(SimulatedInterrupt):
        folder.save(*datasets)
    with pytest.raises(MissingInputError, match="did not finish"):
        report.analyze_corpus(spark, str(tmp_path), str(tmp_path / "report"))


def test_missing_columns_skip_analyses_but_null_values_do_not(spark, tmp_path):
    videos = table(spark, "videos", [video("v", published_at=None)])
    comments = table(spark, "video_comments", [comment("c", None)])

    def run_report(*datasets):
        CorpusFolder(spark, str(tmp_path)).save(*datasets)
        results = report.analyze_corpus(spark, str(tmp_path), str(tmp_path / "report"))
        return rows(report.to_long_format(results))

    assert len({section for section, *_ in run_report(videos, comments)}) == 7
    assert run_report(videos.drop("published_at"), comments.drop("text")) == [
        ("counts", None, "comments", 1),
        ("counts", None, "videos", 1),
        ("top_channels", None, None, 1),
    ]


STORED_COMMENTS = [
    comment(name, "Gaza", fetched_at=make_datetime(days=1))
    for name in ("edited", "tied", "stale")
]
LANDED_PAGES = [
    make_page(
        1,
        [comment_item("edited", "", publishedAt="unknown")],
        fetched_at=make_datetime(days=2),
    ),
    make_page(2, [comment_item("tied", "IDF")], fetched_at=make_datetime(days=1)),
    make_page(
        3,
        [
            comment_item("stale", "IDF"),
            comment_item("late", "IDF", publishedAt="2015-03-01"),
        ],
    ),
]


def merged(spark, job, folder, landed):
    stored_df = table(spark, "video_comments", STORED_COMMENTS)
    return job(str(folder), table(spark, "comment_pages", landed), stored_df)


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    upsert = partial(merged, spark, merging.upsert_comments, tmp_path)
    before = rows(upsert([]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Location, "write_text", stop)
        upsert(LANDED_PAGES)
    assert rows(upsert([])) == before
    assert [row[-1] for row in before] == ["kept"] * 3

    first_df = upsert(LANDED_PAGES)
    second_df = upsert(LANDED_PAGES)
    assert rows(first_df) == rows(second_df)
    assert rows(second_df, "comment_id", "text", "outcome") == [
        ("edited", "", "updated"),
        ("late", "IDF", "inserted"),
        ("stale", "Gaza", "kept"),
        ("tied", "Gaza", "kept"),
    ]


def test_stance_counts_recover_after_interrupted_refresh(spark, tmp_path, monkeypatch):
    refresh = partial(merged, spark, merging.refresh_monthly_stance, tmp_path)
    assert rows(refresh([])) == [(2024, 1, "Pro-Palestine", 3)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(merging.CurrentTotals, "_carry_over", stop)
        refresh(LANDED_PAGES)
    expected = [
        (None, None, "Neutral", 1),
        (2015, 3, "Pro-Israel", 1),
        (2024, 1, "Pro-Palestine", 2),
    ]
    assert rows(refresh(LANDED_PAGES)) == rows(refresh(LANDED_PAGES)) == expected


@pytest.mark.parametrize("stopped_at", ["comment_labels", "video_comments"])
def test_purge_is_resumable_and_idempotent(spark, tmp_path, monkeypatch, stopped_at):
    responses = {
        "gone": [200, 404, 500, None],
        "back": [404, 200],
        "closed": [404, 403],
    }
    statuses = [(name, status) for name, codes in responses.items() for status in codes]
    landed = [
        make_page(n, video_id=name, http_status=code)
        for n, (name, code) in enumerate(statuses)
    ]
    comment_keys = [("lost", "gone"), ("moved", "gone"), ("moved", "back")]
    records_by_table = {
        "videos": [video("gone"), video("Gone"), video("closed"), video("closed")],
        "search_hits": [{"video_id": "gone"}],
        "video_comments": [
            comment(name, video_id=video_id) for name, video_id in comment_keys
        ],
        "comment_labels": [
            {"comment_id": name} for name in ("lost", "moved", "unknown")
        ],
    }
    tables = {
        name: table(spark, name, records) for name, records in records_by_table.items()
    }
    pages = table(spark, "comment_pages", landed)
    job = partial(purge.purge_removed_videos, str(tmp_path), pages)
    original_delete = purge._delete

    def delete_or_interrupt(target, ids):
        (stop if target.path.endswith(stopped_at) else original_delete)(target, ids)

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(purge, "_delete", delete_or_interrupt)
        job(tables)
    job(tables)
    files = set(tmp_path.rglob("*"))
    assert rows(job()) == [
        ("comment_labels", "moved", 1, 1),
        ("comment_labels", "unknown", 1, 1),
        ("video_comments", "moved", 1, 1),
        ("videos", "Gone", 1, 1),
        ("videos", "closed", 2, 2),
    ]
    assert set(tmp_path.rglob("*")) == files


def test_scorer_changes_only_sentiment_section_of_report(spark, odd_dir):
    actual = rows(named_queries()["analyze_with_scorer"](spark, odd_dir))
    lexicon_rows = rows(run_sql(odd_dir, sql_statements()["analyze_corpus"]))
    sql = "SELECT date::VARCHAR, list(coalesce(clean_text, '')) FROM comment_rows GROUP BY date"
    means = {
        day: fmean(map(word_balance_scorer(), texts))
        for day, texts in sql_rows(odd_dir, sql)
    }
    assert actual == [
        (
            section,
            day,
            label,
            pytest.approx(means[day]) if section == "daily_sentiment" else value,
        )
        for section, day, label, value in lexicon_rows
    ]


def test_cli_merge_upserts_videos(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "merge",
                f"--pages={odd_dir}",
                f"--start={odd_dir}",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    stored_df = merging.upsert_videos(
        f"{tmp_path}/videos", table(spark, "video_pages", [])
    )
    assert rows(stored_df) == rows(run_sql(odd_dir, sql_statements()["upsert_videos"]))


def test_cli_follow_streams_from_landing_folder(spark, tmp_path, capsys):
    write_file(
        tmp_path / "landing" / "first.parquet", "video_comments", STORED_COMMENTS
    )
    path_args = [f"--landing={tmp_path}/landing", f"--output={tmp_path}/result"]
    assert main(["follow", "activity", *path_args]) == 1
    assert main(["follow", "stance", *path_args]) == 0
    assert "|2024|    1|Pro-Palestine|    3|" in capsys.readouterr().out


def test_cli_analyzes_collector_json_array_files(spark, tmp_path, capsys):
    videos, comments, output = (
        tmp_path / name for name in ("v.json", "c.json", "report")
    )
    videos.write_text(
        json.dumps([{"video_id": "v", "published_at": "2019-04-02"}], indent=4)
    )
    comments.write_text(
        json.dumps([{"comment_id": "c", "text": "Gaza is very sad"}], indent=4)
    )
    path_args = [f"--videos={videos}", f"--comments={comments}", f"--output={output}"]
    assert main(["analyze", *path_args]) == 0
    assert "|2019|    4|    1|" in capsys.readouterr().out
    assert rows(spark.read.parquet(f"{output}/top_stance")) == [("Pro-Palestine", 1)]
    assert rows(spark.read.parquet(f"{output}/daily_sentiment")) == [
        (None, pytest.approx(-0.9))
    ]


def test_cli_collects_then_reports(spark, odd_dir, tmp_path, capsys):
    path_args = [f"--corpus={tmp_path}/corpus", f"--output={tmp_path}/report"]
    assert main(["report", *path_args]) == 1
    assert "not completely saved" in capsys.readouterr().err
    quota_args = ["--first-year=2014", "--last-year=2014", "--videos-per-search=1"]
    assert main(["collect", f"--pages={odd_dir}", path_args[0], *quota_args]) == 0
    assert main(["report", *path_args]) == 0
    assert column(spark.read.parquet(f"{tmp_path}/report/counts"), "n_videos") == [1]


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *named_queries()
    ]
    assert (
        main(["query", "top_channels", f"--data={odd_dir}", f"--output={tmp_path}"])
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 10
