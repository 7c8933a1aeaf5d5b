"""Tests for bootstrap intervals against a reference implementation. All comments are synthetic."""

import numpy as np
import pytest

from tests.support import comment, rows, sql_rows, write_tables
from threadlens.analyses import uncertainty
from threadlens.plans.stance import stance_share_intervals


@pytest.mark.parametrize("profiles_per_shard", [5, 2_000])
def test_intervals_match_reference_bootstrap(
    spark, data_dir, monkeypatch, profiles_per_shard
):
    monkeypatch.setattr(uncertainty, "PROFILES_PER_SHARD", profiles_per_shard)
    per_video_sql = """SELECT year, month,
                          [count_if(stance = 'Neutral'), count_if(stance = 'Pro-Israel'),
                           count_if(stance = 'Pro-Palestine')]::INT[] AS counts
                   FROM current_comments WHERE year IS NOT NULL GROUP BY year, month, video_id"""
    monthly_counts = sql_rows(
        data_dir,
        f"SELECT year, month, list(counts) FROM ({per_video_sql}) GROUP BY ALL",
    )
    actual = iter(rows(stance_share_intervals(spark, data_dir)))
    rng = np.random.default_rng(1)
    within_tolerance = []
    for year, month, video_counts in monthly_counts:
        counts = np.array(video_counts)
        resampled = counts[rng.integers(len(counts), size=(4_000, len(counts)))].sum(
            axis=1
        )
        quantiles = np.quantile(
            resampled / resampled.sum(axis=1)[:, None], [0.01, 0.05, 0.95, 0.99], axis=0
        )
        for total, bounds in zip(counts.sum(axis=0), quantiles.T):
            *deterministic_fields, low, high = next(actual)
            del deterministic_fields[2]
            assert deterministic_fields == [
                year,
                month,
                counts.sum(),
                len(counts),
                total / counts.sum(),
            ]
            within_tolerance.append(
                bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
            )
    assert next(actual, None) is None and np.mean(within_tolerance) >= 0.98


def test_interval_has_zero_width_for_one_video_and_full_width_for_opposing_videos(
    spark, tmp_path
):
    comments = [
        *(
            comment(f"a{n}", text)
            for n, text in enumerate(["gaza", "gaza", "idf", None])
        ),
        comment("b1", "gaza", published_at="2024-02-01"),
        comment("b2", "idf", published_at="2024-02-29", video_id="other"),
        comment("undated", "idf", published_at="2024-02-30"),
    ]
    folder = write_tables(tmp_path, {"video_comments": comments * 2})
    assert rows(stance_share_intervals(spark, folder)) == [
        (2024, 1, "Neutral", 4, 1, 0.25, 0.25, 0.25),
        (2024, 1, "Pro-Israel", 4, 1, 0.25, 0.25, 0.25),
        (2024, 1, "Pro-Palestine", 4, 1, 0.5, 0.5, 0.5),
        (2024, 2, "Neutral", 2, 2, 0, 0, 0),
        (2024, 2, "Pro-Israel", 2, 2, 0.5, 0, 1),
        (2024, 2, "Pro-Palestine", 2, 2, 0.5, 0, 1),
    ]


def test_empty_input_returns_no_intervals(spark, empty_dir):
    assert stance_share_intervals(spark, empty_dir).isEmpty()
