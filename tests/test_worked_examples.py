"""Tests for named queries against hand-computed results. All records are synthetic."""

import math
from datetime import date
from itertools import count

import pytest

from tests.support import (
    comment,
    comment_item,
    make_datetime,
    make_page,
    rows,
    search_item,
    make_iso_timestamp,
    video,
    write_tables,
)
from threadlens.plans.catalog import named_queries

ISRAEL = "Pro-Israel"
NEUTRAL = "Neutral"
PALESTINE = "Pro-Palestine"
WORD_LISTS = {
    "stop_words": [{"word": "the"}],
    "sentiment_lexicon": [
        {"word": "good", "kind": "polarity", "weight": 0.5},
        {"word": "bad", "kind": "polarity", "weight": -0.5},
        {"word": "very", "kind": "intensifier", "weight": 2.0},
        {"word": "not", "kind": "negator", "weight": -0.5},
    ],
}
_ID_COUNTER = count()


def said(text, published_at=make_iso_timestamp(), **fields):
    return comment(f"c{next(_ID_COUNTER)}", text, published_at=published_at, **fields)


def with_earlier_fetch(record, **fields):
    """Return an earlier fetch with the given fields overridden, followed by the record itself."""
    return [{**record, **fields, "fetched_at": make_datetime(days=-1)}, record]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **tables):
        return rows(
            named_queries()[name](spark, write_tables(tmp_path, WORD_LISTS | tables))
        )

    return run_query


def test_yearly_channel_ranking(answer):
    def make_video(channel, year, views):
        fields = {
            "channel_id": channel,
            "published_at": f"{year}-12-31",
            "view_count": views,
        }
        return video(f"v{next(_ID_COUNTER)}", **fields)

    videos = [
        *(make_video(channel, 2020, 1) for channel in "Zabcdefghij"),
        *with_earlier_fetch(make_video("j", 2021, 6), view_count=100),
        make_video("j", 2021, None),
        make_video("new", 2021, 2),
        make_video(None, 2021, 50),
        make_video("a", "when", 50),
        make_video("j", 2023, None),
    ]
    assert answer("yearly_channel_ranking", videos=videos) == [
        *(
            (2020, rank, name, 1, 1, 1 / 11, None)
            for rank, name in enumerate("Zabcdefghi", 1)
        ),
        (2021, 1, "j", 6, 2, 0.75, 11),
        (2021, 2, "new", 2, 1, 0.25, None),
        (2023, 1, "j", 0, 1, None, None),
    ]


def test_comment_delay_profile(answer):
    videos = [
        video("v", published_at="2023-12-31T16:00-08:00"),
        video("undated", published_at=""),
    ]
    day_seconds = 86_400
    delays = [
        -1,
        0,
        3_599,
        3_600,
        day_seconds,
        7 * day_seconds,
        30 * day_seconds,
        365 * day_seconds,
    ]
    comments = [
        *(said("", make_iso_timestamp(seconds=delay)) for delay in delays),
        said("", None),
        said("", video_id="undated"),
        said("", video_id="unknown"),
    ]
    assert answer(
        "comment_delay_profile", videos=videos, video_comments=comments * 2
    ) == [
        (2024, "before", 1, 0.125),
        (2024, "day", 1, 0.125),
        (2024, "hour", 2, 0.25),
        (2024, "later", 1, 0.125),
        (2024, "month", 1, 0.125),
        (2024, "week", 1, 0.125),
        (2024, "year", 1, 0.125),
    ]


def test_copy_paste_campaigns(answer):
    def make_duplicate_comments(text, authors, video_ids, dates=(None,) * 4):
        return [
            said(text, d, author=a, video_id=v)
            for a, v, d in zip(authors, video_ids, dates)
        ]

    comments = [
        *make_duplicate_comments(
            "one two three four five", ["a", "A", None], "vvw", ["2024-03-01", "", None]
        ),
        said(" ONE, two 3 three\nfour  five!", "2024-01-05T23:00:00-08:00", author="b"),
        *make_duplicate_comments("never with any readable date", "abc", "vww"),
        *make_duplicate_comments("only four words here", "abc", "vww"),
        *make_duplicate_comments("all under the same video", "abc", "vvv"),
        *make_duplicate_comments(
            "by only two real authors", ["a", "b", "", None], "vwvw"
        ),
    ]
    assert answer("copy_paste_campaigns", video_comments=comments * 2) == [
        ("never with any readable date", 3, 3, 2, None, None),
        ("one two three four five", 4, 3, 2, date(2024, 1, 5), date(2024, 3, 1)),
    ]


def test_stance_keyword_audit(answer):
    texts = ["midfield", "Gaza, I.D.F.", "gazan gaza genocide", None]
    actual = answer("stance_keyword_audit", video_comments=[*map(said, texts)] * 2)
    assert len(actual) == 11
    assert [row for row in actual if any(row[2:])] == [
        ("gaza", PALESTINE, 4, 4, 2),
        ("genocide", PALESTINE, 2, 2, 0),
        ("idf", ISRAEL, 4, 2, 4),
    ]


def test_author_stance_changes(answer):
    history = [
        ("ann", 2020, ["gaza", None, "hello"]),
        ("ann", 2021, ["gaza", "idf"]),
        ("ann", 2023, ["idf"]),
        ("Ann", 2023, ["idf"]),
        ("Ann", "when", ["gaza", "gaza"]),
        ("", 2023, ["idf"]),
        (None, 2023, ["idf"]),
    ]
    comments = [
        said(t, f"{year}-12-31", author=author)
        for author, year, texts in history
        for t in texts
    ]
    assert answer("author_stance_changes", video_comments=comments) == [
        (2020, "Absent", PALESTINE, 1),
        (2021, PALESTINE, NEUTRAL, 1),
        (2023, "Absent", ISRAEL, 2),
    ]


def test_rolling_sentiment(answer):
    comments = [
        *with_earlier_fetch(said("very good", "2024-01-01"), text="bad"),
        said(None, "2024-01-01"),
        said("bad", "2024-02-05"),
        said("bad", "2024-02-30"),
    ]
    assert answer("rolling_sentiment", video_comments=comments) == [
        (date(2024, 1, 1), 2, 0.5, None),
        *((date(2024, 1, day), 0, 0.5, None) for day in range(2, 8)),
        *((date(2024, 1, day), 0, None, 0.5) for day in range(8, 32)),
        *((date(2024, 2, day), 0, None, 0.5) for day in range(1, 5)),
        (date(2024, 2, 5), 1, -0.5, None),
    ]


def test_monthly_rising_terms(answer):
    texts_by_date = {
        "2023-12-31": ["flat", "flat", "flat grown", "twice twice twice", "twice"],
        "2024-01-01": ["the zeal able flat grown"] * 3 + [None],
        "2024-03-01": ["flat"] * 3,
        "unknown": ["lost"] * 3,
    }
    comments = [
        said(text, day) for day, texts in texts_by_date.items() for text in texts
    ]
    assert answer("monthly_rising_terms", video_comments=comments * 2) == [
        (2023, 12, 1, "flat", 3, 0, 4.0),
        (2024, 1, 1, "able", 3, 0, 4.0),
        (2024, 1, 2, "zeal", 3, 0, 4.0),
        (2024, 1, 3, "grown", 3, 1, 2.0),
        (2024, 3, 1, "flat", 3, 0, 4.0),
    ]


def test_video_key_terms(answer):
    comments = [
        said("the z e d c", video_id="one"),
        said("z b a both", video_id="one"),
        *with_earlier_fetch(said("Both!", video_id="two"), text="z"),
        said(None, video_id="silent"),
    ]
    rare_idf = math.log(4 / 2)
    shared_idf = math.log(4 / 3)
    assert answer("video_key_terms", video_comments=comments) == [
        ("one", 1, "z", 2, pytest.approx(2 * rare_idf)),
        *(
            ("one", rank, term, 1, pytest.approx(rare_idf))
            for rank, term in enumerate("abcd", 2)
        ),
        ("two", 1, "both", 1, pytest.approx(shared_idf)),
    ]


def test_collection_health(answer):
    items = [
        *[comment_item("c")] * 2,
        comment_item(None),
        comment_item("d", likeCount="1K"),
    ]
    comment_pages = [
        make_page(1, items),
        make_page(2),
        make_page(3, http_status=403),
        make_page(4, body=None),
    ]
    search_pages = [
        make_page(1, [search_item("v")]),
        make_page(2, http_status=403),
        make_page(3, http_status=None),
    ]
    assert answer(
        "collection_health", comment_pages=comment_pages, search_pages=search_pages
    ) == [
        ("comment_pages", "accepted", 1, 2),
        ("comment_pages", "bad_counter", 1, 1),
        ("comment_pages", "bad_json", 1, 0),
        ("comment_pages", "comments_disabled", 1, 0),
        ("comment_pages", "empty_page", 1, 0),
        ("comment_pages", "missing_field", 1, 1),
        ("search_pages", "accepted", 1, 1),
        ("search_pages", "request_failed", 2, 0),
    ]


def test_comment_edits(answer):
    versions = ["gaza", "gaza", "Gaza", "gaza idf", None, None, ""]
    fetches = [
        comment("c", text, fetched_at=make_datetime(days=n))
        for n, text in enumerate(versions)
    ]
    assert answer(
        "comment_edits", video_comments=[*fetches[::-1] * 2, said("idf")]
    ) == [
        ("c", make_datetime(days=2), make_datetime(days=1), PALESTINE, PALESTINE),
        ("c", make_datetime(days=3), make_datetime(days=2), PALESTINE, NEUTRAL),
        ("c", make_datetime(days=4), make_datetime(days=3), NEUTRAL, NEUTRAL),
        ("c", make_datetime(days=6), make_datetime(days=5), NEUTRAL, NEUTRAL),
    ]


def test_sentiment_rule_accuracy(answer):
    label_by_text = {
        "good": "positive",
        "not bad": "positive",
        "good bad": "positive",
        None: "neutral",
        "bad": None,
    }
    comments = [comment(str(n), text) for n, text in enumerate(label_by_text)]
    indexed_labels = enumerate([*label_by_text.values(), "negative"])
    labels = [
        {"comment_id": str(n), "hand_tone": label, "fold": "test"}
        for n, label in indexed_labels
    ]
    assert answer(
        "sentiment_rule_accuracy", video_comments=comments, comment_labels=labels
    ) == [
        ("neutral", "neutral", 1, 1.0, 0.5),
        ("positive", "neutral", 1, 1 / 3, 0.5),
        ("positive", "positive", 2, 2 / 3, 1.0),
    ]


def test_channel_title_conflicts(answer):
    uploads = [("News", "a", 1), ("News", "a", 1), ("News", "b", None), ("Old", "b", 5)]
    uploads += [("news", "c", 7), (None, "c", 7), ("news", None, 7)]
    videos = [
        video("v", channel_title=t, channel_id=c, view_count=n) for t, c, n in uploads
    ]
    assert answer("channel_title_conflicts", videos=videos) == [
        ("News", "a", 2, 2, 2, 1),
        ("News", "b", 1, None, 2, 2),
        ("Old", "b", 1, 5, 1, 2),
    ]
