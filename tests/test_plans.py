"""Tests for the physical plan properties that determine whether a query scales to a large corpus."""

import re
from pathlib import Path

import pytest

from tests.support import comment, get_executed_plan, rows, session_settings, table
from threadlens.analyses import terms
from threadlens.plans.catalog import named_queries

QUERIES = named_queries()
QUERIES_WITHOUT_TEXT_SHUFFLE = [
    "author_stance_changes",
    "channel_audience_stance",
    "copy_paste_campaigns",
    "daily_sentiment",
    "frequent_terms_approx",
    "monthly_stance_trend",
    "monthly_theme_share",
    "report_facts",
    "rolling_sentiment",
    "stance_by_video_month",
    "stance_keyword_audit",
    "video_reception",
]
QUERIES_WITH_TEXT_SHUFFLE = [
    "monthly_rising_terms",
    "stance_distinctive_terms",
    "top_phrases",
]
PER_ROW_QUERIES = [
    "comment_sentiment",
    "comment_stance",
    "custom_keyword_labels",
    "prepare_comment_text",
]


@pytest.fixture(scope="module")
def plan_of(spark, data_dir, tmp_path_factory):
    """Return a function that plans a query over multi-file tables, simulating a large corpus."""
    folder = tmp_path_factory.mktemp("many-files")
    for name in (
        "video_comments",
        "videos",
        "stop_words",
        "sentiment_lexicon",
        "theme_keywords",
    ):
        source_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        repartitioned_df = source_df.repartition(spark.sparkContext.defaultParallelism)
        repartitioned_df.write.parquet(f"{folder}/{name}.parquet")

    def get_physical_plan(name: str):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            return (
                QUERIES[name](spark, str(folder))._jdf.queryExecution().executedPlan()
            )

    return get_physical_plan


def shuffled_columns(node) -> set[str]:
    is_shuffle = node.nodeName() == "Exchange"
    columns = set(node.schema().fieldNames()) if is_shuffle else set()
    children = node.children()
    return columns.union(
        *(shuffled_columns(children.apply(i)) for i in range(children.size()))
    )


@pytest.mark.parametrize(
    "name", QUERIES_WITHOUT_TEXT_SHUFFLE + QUERIES_WITH_TEXT_SHUFFLE + PER_ROW_QUERIES
)
def test_text_is_cleaned_once_in_jvm_and_shuffled_only_when_required(plan_of, name):
    plan = plan_of(name)
    assert plan.toString().count("regexp_replace(lower(text") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan.toString())
    assert bool({"text", "clean_text"} & shuffled_columns(plan)) == (
        name in QUERIES_WITH_TEXT_SHUFFLE
    )


def test_top_comments_does_not_shuffle_text_before_broadcast_join(plan_of):
    node = plan_of("top_comments_per_stance")
    while node.nodeName() != "BroadcastHashJoin":
        node = node.children().head()
    assert "text" not in shuffled_columns(node)


def test_top_phrases_does_not_group_by_comment_id(plan_of):
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", plan_of("top_phrases").toString()
    )
    assert grouping_keys and not any("comment_id" in keys for keys in grouping_keys)


def test_top_phrases_partition_count_scales_with_text_size(spark, monkeypatch):
    text = "red fox red fox"
    monkeypatch.setattr(terms, "PHRASE_TEXT_PER_TASK", 2 * len(text), raising=False)
    for scale_factor in (2, 4):
        n_tasks = scale_factor * spark.sparkContext.defaultParallelism
        comments = [comment(str(i), text) for i in range(n_tasks)] * 2
        top_df = terms.top_phrases(table(spark, "video_comments", comments), [])
        partition_counts = re.findall(
            r" Exchange \w+\((?!n_words).*?, (\d+)\), [A-Z]", get_executed_plan(top_df)
        )
        assert partition_counts == [str(n_tasks)] * 2
        assert rows(top_df) == [
            (2, 1, "fox red", n_tasks, n_tasks),
            (2, 2, "red fox", n_tasks, 2 * n_tasks),
            (3, 1, "fox red fox", n_tasks, n_tasks),
            (3, 2, "red fox red", n_tasks, n_tasks),
        ]


def test_scans_prune_unused_columns(plan_of):
    assert (
        "struct<channel_title:string,view_count:bigint>"
        in plan_of("top_channels").toString()
    )
    assert "struct<text:string>" in plan_of("stance_distribution").toString()


@pytest.mark.parametrize("name", ["top_channels", "find_videos", "dominant_stance"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name).toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(("partitions", "shuffles"), [("8", 2), ("50000", 3)])
def test_quota_applies_partial_group_limit_before_each_shuffle(
    spark, plan_of, partitions, shuffles
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        plan = plan_of("cap_comments").toString()
    assert (
        len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)) == shuffles
    )
    assert plan.count("Exchange") == shuffles


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"(?m)^\| `(\w+)`", guide) == list(QUERIES)
