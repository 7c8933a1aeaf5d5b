"""Test shared operators against brute-force results on skewed data (one key has 1/3 of the rows)."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, uuid, when

from tests.support import (
    get_executed_plan,
    create_df,
    make_datetime,
    rows,
    session_settings,
)
from threadlens.operators import joins
from threadlens.operators.joins import lookup, salted_lookup
from threadlens.operators.quantiles import compute_exact_quantiles, histogram
from threadlens.operators.ranking import top_per_group
from threadlens.operators.sequences import trailing_counts, with_previous

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def generate_skewed_rows(value_fn, n: int = 900) -> list[tuple]:
    """Return n (key, id, value) rows, about a third of which share one hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, "", *"abcdefgh"]
    return [(rng.choice(keys), row_id, value_fn(rng)) for row_id in range(n)]


def group_by_key(records) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[record[0]].append(record)
    return groups


@pytest.mark.parametrize("n", [1, 3, 70, 2000])
def test_top_per_group(spark, n):
    records = generate_skewed_rows(lambda rng: rng.randint(0, 5))
    df = create_df(spark, "key string, id int, value int", records)
    top_df = top_per_group(df, ["key"], [desc("value")], "id", n, "rank")
    expected = {
        (*record, rank)
        for group in group_by_key(records).values()
        for rank, record in enumerate(
            sorted(group, key=lambda r: (-r[2], r[1]))[:n], start=1
        )
    }
    assert set(rows(top_df)) == expected


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_with_previous_spans_range_partition_boundaries(spark, partitions):
    records = generate_skewed_rows(lambda rng: rng.choice([None, 1, 2]), n=150)
    df = create_df(spark, "key string, id int, value int", records)
    with session_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        actual = rows(with_previous(df, "key", ["id"], ["value"]), "id", "previous")
    expected = {
        record[1]: previous and {"value": previous[2]}
        for group in group_by_key(records).values()
        for previous, record in zip([None, *group], group)
    }
    assert dict(actual) == expected


def test_with_previous_shuffles_once_without_skew(spark):
    df = spark.range(1_000).withColumn("key", col("id") % 100)
    assert (
        get_executed_plan(with_previous(df, "key", ["id"], ["id"])).count("Exchange")
        == 1
    )


def test_trailing_counts_window_bounds_are_inclusive(spark):
    def random_timestamp(rng):
        return make_datetime(
            seconds=150 * rng.randint(-60, 60), microseconds=rng.choice([0, 0, 1, -1])
        )

    records = generate_skewed_rows(random_timestamp)
    df = create_df(spark, "key string, id int, time timestamp", records)
    expected = {
        (
            key,
            ts,
            sum(0 <= (ts - other_ts).total_seconds() <= 600 for *_, other_ts in group),
        )
        for key, group in group_by_key(records).items()
        for *_, ts in group
    }
    actual = rows(trailing_counts(df, "key", "time", 600))
    assert (len(actual), set(actual)) == (len(expected), expected)


def test_exact_quantiles(spark):
    def random_value(rng):
        base = rng.choice([None, 0, 0, -(10**6), 10**12, 2**63 - 9, 9 - 2**63])
        return base and base + rng.randint(-8, 8)

    records = [
        *generate_skewed_rows(random_value),
        ("single", -1, 4),
        ("nothing", -2, None),
    ]
    percents = [1, 25, 50, 75, 100]
    counts = histogram(
        create_df(spark, "key string, id int, x bigint", records), ["key"], "x"
    )
    groups = group_by_key(record for record in records if record[2] is not None)
    expected = {
        (
            key,
            percent,
            sorted(x for *_, x in group)[math.ceil(percent * len(group) / 100) - 1],
        )
        for key, group in groups.items()
        for percent in percents
    }
    assert set(rows(compute_exact_quantiles(counts, ["key"], percents))) == expected


def test_lookup_is_null_safe_and_preserves_column_order(spark):
    facts_df = create_df(spark, "id int, key string", [(1, "a"), (2, None), (3, "b")])
    lookup_df = create_df(
        spark, "key string, name string", [("a", "first"), (None, "unknown")]
    )
    assert rows(lookup(facts_df, lookup_df, ["key"], "left")) == [
        (1, "a", "first"),
        (2, None, "unknown"),
        (3, "b", None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_uses_skew_join_against_aggregated_table(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts_df = spark.range(0, 30_000, numPartitions=8).select(
        key.alias("key"), uuid().alias("load")
    )
    aggregated_df = spark.range(30_000).groupBy(col("id").alias("key")).count()
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            lookup(facts_df, aggregated_df, ["key"], how)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_distributes_identical_rows_across_partitions(spark, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    facts_df = spark.range(0, 30_000, numPartitions=32).select(key.alias("key"))
    aggregated_df = spark.range(0, 30_000, 2).groupBy(col("id").alias("key")).count()
    no_aqe_conf = {**LOW_SKEW_THRESHOLD_CONF, "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, no_aqe_conf):
        joined_df = salted_lookup(facts_df, aggregated_df, ["key"], how)
        assert rows(joined_df) == rows(facts_df.join(aggregated_df, "key", how))
        partition_sizes = Counter(rows(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 5_000


@pytest.mark.parametrize(("table_rows", "counts"), [(100, 0), (10**9, 1)])
def test_hot_key_detection_runs_only_if_table_is_too_large_to_broadcast(
    spark, monkeypatch, table_rows, counts
):
    calls = []
    monkeypatch.setattr(joins, "hot_keys", lambda *args: calls.append(args))
    salted_lookup(spark.range(10**10), spark.range(table_rows), ["id"], "left")
    assert len(calls) == counts


@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_join_keys_allow_mixed_integer_widths_and_reject_other_type_mismatches(
    spark, join
):
    int_df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    bigint_df = create_df(
        spark,
        "key bigint, name string",
        [(1, "one"), (2**32 + 2, "far"), (None, "none")],
    )
    assert rows(join(int_df, bigint_df, ["key"])) == [
        (None, "none"),
        (1, "one"),
        (1, "one"),
    ]
    with pytest.raises(TypeError, match="bigint.*string"):
        join(int_df, create_df(spark, "key string", [("1",)]), ["key"])
