from datetime import UTC, date, datetime

import pytest

from tests.support import (
    create_df,
    collect_ordered_rows,
    session_settings,
    create_text_df,
)
from threadlens.functions.dates import duration_seconds, instant, utc_year, written_date
from threadlens.operators.annotations import with_calendar, with_month_start

DATES = {
    "2023-10-31T23:59:59-08:00": date(2023, 10, 31),
    "2024-02-29": date(2024, 2, 29),
    "2024-02-29junk": date(2024, 2, 29),
    **dict.fromkeys(
        ["2023-02-29", "2023-1-05", " 2023-01-05", "2023", "0000-01-01", "", None]
    ),
}
INSTANTS = {
    "2023-12-31T20:00:00-08:00": datetime(2024, 1, 1, 4, tzinfo=UTC),
    "2023-06-01T05:30:00+0530": datetime(2023, 6, 1, tzinfo=UTC),
    "2023-06-01T10:00Z": datetime(2023, 6, 1, 10, tzinfo=UTC),
    "2023-06-01T10:00+02:00": datetime(2023, 6, 1, 8, tzinfo=UTC),
    **dict.fromkeys(["2023-06-01T10:00", "2023-06-01T10:00.5Z", "2023-06-01T10Z"]),
    "2023-06-01T00:00:00.25Z": datetime(2023, 6, 1, microsecond=250_000, tzinfo=UTC),
    **dict.fromkeys(
        ["2023-06-01T00:00:00", "2023-06-01", "2023-06-01T00:00:00Z\n", "now", None]
    ),
    **dict.fromkeys(
        ["2023-02-30T00:00:00Z", "2023-06-01T00:61:00Z", "2023-06-01T00:00:00+99:00"]
    ),
}
DURATIONS = {
    "PT7M2S": 422,
    "P1DT2H5S": 93_605,
    "P0D": 0,
    "PT99999999999999999999S": 1e20,
    **dict.fromkeys(["4:13", "PT1.5S", "P1W", "pt1m", "PT1M\n", "", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [(written_date, DATES), (instant, INSTANTS), (duration_seconds, DURATIONS)],
)
def test_parsers_return_value_or_null_without_raising(spark, parse, cases, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                collect_ordered_rows(
                    create_text_df(spark, cases).select("text", parse("text"))
                )
            )
            == cases
        )


def test_utc_year_ignores_session_time_zone(spark):
    timestamps = create_text_df(
        spark, ["2023-12-31T23:59:59Z", "1969-12-31T23:59:59.5Z"]
    )
    assert collect_ordered_rows(timestamps.select(utc_year(instant("text")))) == [
        (2023,),
        (1969,),
    ]


def test_calendar_fields(spark):
    timestamps = create_df(
        spark, "published_at string", [("2023-10-31T23:59:59Z",), ("unknown",)]
    )
    assert collect_ordered_rows(
        with_month_start(with_calendar(timestamps)).drop("published_at")
    ) == [
        (date(2023, 10, 31), 2023, 10, date(2023, 10, 1)),
        (None, None, None, None),
    ]
