"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random

import pytest
from tests.support import (
    assert_same_table,
    comment,
    make_datetime,
    rows,
    run_sql,
    session_settings,
    make_iso_timestamp,
    video,
    write_file,
)
from threadlens.errors import CheckpointMismatchError
from threadlens.plans.catalog import sql_statements
from threadlens.plans.streams import stream_channel_activity
from threadlens.sources import schemas
from threadlens.sources.tables import Tables
from threadlens.sources.versioned import VersionedTable
from threadlens.streaming import channels, ingest, sessions, trends
from threadlens.streaming.runner import StreamSettings, commit_once
from threadlens.streaming.sources import replay_table_as_stream, read_parquet_stream

# Maps each query to its input table, its job and the static tables passed to that job.
JOBS = {
    "stream_comment_ingest": ("comment_pages", ingest.ingest_comments, {}),
    "stream_monthly_stance": ("video_comments", trends.follow_monthly_stance, {}),
    "stream_daily_sentiment": (
        "video_comments",
        trends.follow_daily_sentiment,
        {"lexicon": "sentiment_lexicon"},
    ),
    "stream_channel_totals": ("videos", channels.follow_channel_totals, {}),
    "stream_channel_activity": (
        "video_comments",
        channels.follow_channel_activity,
        {"videos": "videos"},
    ),
    "stream_discussion_sessions": (
        "video_comments",
        sessions.follow_discussion_sessions,
        {},
    ),
}


class StreamHarness:
    """Write input files one at a time, restarting the job from its checkpoint after each."""

    def __init__(self, spark, folder, name, job, **job_kwargs):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.job, self.arguments = job, job_kwargs
        self.landed = 0

    def run(self):
        stream = read_parquet_stream(
            self.spark, f"{self.folder}/in", schemas.TABLE_SCHEMAS[self.name], 1
        )
        return self.job(
            stream, folder=f"{self.folder}/out", **self.arguments
        ).final_result()

    def land(self, records):
        self.landed += 1
        write_file(self.folder / "in" / f"{self.landed}.parquet", self.name, records)
        return self.run()


def test_streaming_quarantine_matches_batch(spark, odd_dir, tmp_path):
    job = ingest.ingest_comments(
        replay_table_as_stream(Tables(spark, odd_dir), "comment_pages"), str(tmp_path)
    )
    job.final_result()
    assert sum(batch.numInputRows > 0 for batch in job.query.recentProgress) >= 3
    expected_sql = (
        f"FROM ({sql_statements()['quarantine_pages']}) WHERE source = 'comment_pages'"
    )
    assert_same_table(
        ingest.get_quarantine_table(spark, str(tmp_path)).read(),
        run_sql(odd_dir, expected_sql),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_commit_once_is_idempotent_and_raises_on_checkpoint_mismatch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        commit_once(table, spark.range(1), batch_id)
    for batch_id in (0, 3):
        with pytest.raises(CheckpointMismatchError):
            commit_once(table, spark.range(1), batch_id)
    assert table.read().count() == 2


def test_late_comment_merges_two_sessions(spark, tmp_path):
    def make_comments(*minutes):
        return [
            comment(f"c{minute}", published_at=make_iso_timestamp(minutes=minute))
            for minute in minutes
        ]

    def make_session_row(start_minute, end_minute, n_comments):
        return (
            "v",
            make_datetime(minutes=start_minute),
            make_datetime(minutes=end_minute),
            n_comments,
        )

    harness = StreamHarness(
        spark, tmp_path, "video_comments", sessions.follow_discussion_sessions
    )
    separate_sessions = [
        make_session_row(0, 0, 1),
        make_session_row(60, 60, 1),
        make_session_row(91, 91, 1),
    ]
    assert rows(harness.land(make_comments(0, 60, 91))) == separate_sessions
    assert rows(harness.land(make_comments(30, 60, -5))) == [
        make_session_row(-5, 60, 4),
        make_session_row(91, 91, 1),
    ]


def test_channel_title_with_no_remaining_videos_is_deleted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "videos", channels.follow_channel_totals)
    original = video("v", channel_title="Old", view_count=9)
    renamed = video(
        "v", channel_title=None, view_count=None, fetched_at=make_datetime(days=1)
    )
    assert rows(harness.land([original])) == [("Old", 9, 1)]
    assert (
        rows(harness.land([renamed]))
        == rows(harness.land([original]))
        == [(None, None, 1)]
    )


def test_channel_activity_matches_batch_with_broadcast_disabled(spark, odd_dir):
    expected = run_sql(odd_dir, sql_statements()["stream_channel_activity"])
    assert expected.num_rows > 0
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_table(stream_channel_activity(spark, odd_dir), expected)


def test_sentiment_state_excludes_text_and_uses_configured_partitions(
    spark, odd_dir, tmp_path, capsys
):
    comments = replay_table_as_stream(Tables(spark, odd_dir), "video_comments")
    settings = StreamSettings(None, 3)
    job = trends.follow_daily_sentiment(comments, str(tmp_path), settings=settings)
    job.final_result()
    assert job.query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    job.query.explain()
    [map_in_arrow_node] = [
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    ]
    assert "sentiment_score" in map_in_arrow_node and "text" not in map_in_arrow_node
