"""Test parameters, row order and error bounds, which the SQL parity tests do not cover."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat, desc, lit, translate, when

from tests.support import (
    column,
    comment,
    collect_ordered_rows,
    make_datetime,
    rows,
    sql_rows,
    make_iso_timestamp,
    table,
    video,
)
from threadlens.analyses import (
    channels,
    commenters,
    engagement,
    selection,
    terms,
    trends,
)
from threadlens.plans import engagement as engagement_queries
from threadlens.plans.catalog import named_queries
from threadlens.plans.terms import frequent_terms_approx

NEXT_DAY = make_iso_timestamp(days=1)
VIDEOS = [
    video("v1", channel_title="Alpha", title="Peace talks", view_count=10),
    video(
        "v2", channel_title="Alpha", title="PEACE", description="talks", view_count=20
    ),
    video(
        "v3",
        channel_title="Beta",
        title="peace talks",
        view_count=30,
        published_at=NEXT_DAY,
    ),
    video("v4", title="talks", view_count=1000, channel_id="other"),
    video(
        "v5",
        channel_title="Gamma",
        title="peace talks",
        view_count=None,
        published_at=None,
    ),
]


@pytest.fixture
def videos(spark):
    return table(spark, "videos", VIDEOS)


def collect_video_ids(result) -> list[str]:
    return [video_id for _, video_id in rows(result, "result_rank", "video_id")]


def test_search_applies_time_bounds_limit_and_order(videos):
    def search(**options):
        return collect_video_ids(
            selection.find_videos(videos, "Talks peace", **options)
        )

    assert search() == ["v3", "v1", "v2", "v5"]
    assert search(after=make_datetime(days=1)) == ["v3"]
    assert search(before=make_datetime(), limit=1) == ["v1"]
    assert search(order_by=[desc("view_count")], limit=2) == ["v3", "v2"]
    with pytest.raises(ValueError, match="time zone"):
        search(after=datetime(2024, 1, 1))


def test_search_matches_only_latest_title(spark):
    snapshots = [
        video("v", title="peace"),
        video("v", title="war", fetched_at=make_datetime(days=1)),
    ]
    assert selection.find_videos(table(spark, "videos", snapshots), "peace").isEmpty()


def test_limits_drop_oldest_records(spark, videos):
    selected_videos = selection.videos_per_year(videos, "peace", 2024, 2024, 2)
    assert column(selected_videos, "video_id") == ["v1", "v3"]
    records = [comment("new", published_at=NEXT_DAY)] * 2
    records += [comment("old"), comment("undated", published_at="unknown")]
    capped_comments = selection.cap_comments(table(spark, "video_comments", records), 2)
    assert rows(capped_comments, "comment_rank", "comment_id") == [
        (1, "new"),
        (2, "old"),
    ]


def test_channel_totals_are_sorted_by_views_descending(videos):
    assert collect_ordered_rows(channels.channel_totals(videos)) == [
        (None, 1000, 1),
        ("Alpha", 30, 2),
        ("Beta", 30, 1),
        ("Gamma", None, 1),
    ]
    assert collect_ordered_rows(channels.top_channels(videos, 1, "channel_id")) == [
        (1, "other", 1000, 1)
    ]


@pytest.mark.parametrize(
    "name", ["monthly_video_counts", "monthly_stance_trend", "daily_sentiment"]
)
def test_time_series_are_sorted_chronologically_with_nulls_first(spark, odd_dir, name):
    series = named_queries()[name](spark, odd_dir).toArrow()
    assert collect_ordered_rows(series) == rows(series)
    assert collect_ordered_rows(series)[0][0] is None


def test_overlap_uses_all_64_bits(spark):
    ids = [f"{number:02d}" for number in range(64)]
    videos = table(
        spark, "videos", [video(record_id, channel_id=record_id) for record_id in ids]
    )
    comments = table(
        spark,
        "video_comments",
        [comment(record_id, video_id=record_id) for record_id in ids],
    )
    overlap = channels.channel_audience_overlap(videos, comments, 64)
    assert column(overlap, "jaccard") == [1.0] * (64 * 63 // 2)


def test_low_volume_day_ends_spike_episode(spark):
    daily_counts = {0: 10, 1: 12, 2: 12, 3: 9, 4: 10}
    records = [
        comment(
            f"{day}-{number}",
            video_id=f"v{number % 2}",
            published_at=make_iso_timestamp(days=day),
        )
        for day, count in daily_counts.items()
        for number in range(count)
    ]
    days = [make_datetime(days=day).date() for day in daily_counts]
    assert rows(
        trends.comment_spike_episodes(table(spark, "video_comments", records))
    ) == [
        (days[0], days[2], 34, days[1], "v0"),
        (days[4], days[4], 10, days[4], "v0"),
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_engagement_summary(videos, exact):
    names, views, likes, _ = zip(
        *collect_ordered_rows(engagement.engagement_summary(videos, exact))
    )
    assert names == ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
    assert views == pytest.approx((4, 265, 490.068022, 10, 10, 20, 30, 1000))
    assert likes == (0, *[None] * 7)


def assert_near_quartile(sorted_values: list[int], percent: int, value: int) -> None:
    tolerance = 0.0001 * len(sorted_values) + 1
    target_rank = percent / 100 * len(sorted_values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approximate_quartiles_on_sample_data(spark, data_dir):
    quartiles = rows(engagement_queries.engagement_quartiles_approx(spark, data_dir))
    assert len(quartiles) == 12
    for metric, percent, n_values, value in quartiles:
        source = (
            "like_count FROM video_comments"
            if "likes" in metric
            else f"{metric} FROM videos"
        )
        sorted_values = [
            x for (x,) in sql_rows(data_dir, f"SELECT {source}") if x is not None
        ]
        assert n_values == len(sorted_values)
        assert_near_quartile(sorted_values, percent, value)


def test_approximate_quartiles_when_sketches_compress_and_merge(spark):
    n = 1_000_003
    shuffled = spark.range(0, n, numPartitions=16).select(
        (col("id") * 7_919 % n).alias("x")
    )
    for _, percent, _, value in rows(engagement.approximate_quartiles(shuffled, ["x"])):
        assert_near_quartile(range(n), percent, value)


def test_quartiles_are_null_for_empty_input(spark, empty_dir):
    quartiles = engagement_queries.engagement_quartiles_approx(spark, empty_dir)
    assert rows(quartiles, "n_values", "value") == [(0, None)] * 12


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_distinct_commenter_estimates_are_close_to_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = sql_rows(
        folder,
        """SELECT period, count(*), count(DISTINCT author)
           FROM (SELECT author, unnest([strftime(date, '%Y-%m'), year::VARCHAR, 'all']) AS period
                 FROM comment_rows WHERE author <> '' AND date IS NOT NULL)
           GROUP BY period""",
    )
    estimates = rows(engagement_queries.distinct_commenters_approx(spark, folder))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_commenter_sketch_size_is_bounded(spark):
    comments = spark.range(300_000).selectExpr(
        "string(id) author", "'2024-01-01' published_at"
    )
    sketches = commenters.monthly_commenter_sketches(comments)
    assert len(sketches.first()["authors"]) < 20_000
    estimates = column(commenters.distinct_commenters(sketches), "n_authors")
    assert estimates == pytest.approx([300_000] * 3, rel=0.03)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_frequent_terms_are_within_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = sql_rows(
        folder,
        """SELECT year, term, count(*), sum(count(*)) OVER (PARTITION BY year)::BIGINT
           FROM (SELECT year, unnest(words) AS term FROM comment_rows WHERE year IS NOT NULL)
           WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY year, term""",
    )
    estimates = {row[:2]: row[2:] for row in rows(frequent_terms_approx(spark, folder))}
    assert {row[:2] for row in exact if row[2] >= 0.005 * row[3]} <= estimates.keys()
    allowed = {row[:2]: row[2:] for row in exact if row[2] >= 0.004 * row[3]}
    for key, (estimate, total) in estimates.items():
        assert total == allowed[key][1]
        assert abs(estimate - allowed[key][0]) <= 0.001 * total


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    unique_term = translate(concat(lit("x"), "id"), "0123456789", "abcdefghij")
    text = when(col("id") % 200 == 0, "often").when(col("id") % 256 == 1, "seldom")
    comments = spark.range(400_000).select(
        text.otherwise(unique_term).alias("text"),
        lit("2024-01-01").alias("published_at"),
    )
    assert rows(terms.frequent_terms(comments)) == [
        (2024, "often", pytest.approx(2_000, abs=400), 400_000)
    ]


def test_low_min_share_uses_larger_sketch_or_raises(spark):
    word = translate(concat(lit("x"), "id"), "0123456789", "abcdefghij").alias("text")
    comments = spark.range(12_000).select(word, lit("2024-01-01").alias("published_at"))
    assert terms.frequent_terms(comments, min_share=0.00008).count() == 12_000
    with pytest.raises(ValueError, match="No sketch"):
        terms.frequent_terms(comments, min_share=0.00001)
