"""Tests for raw page parsing. All pages, including the malformed ones, are synthetic."""

import json

import pytest

from tests.support import (
    column,
    comment_item,
    make_page,
    rows,
    search_item,
    table,
    video_item,
)
from threadlens.sources import pages

VALID_BODY = json.dumps({"items": [comment_item("c")]})
BAD_BODIES = [
    *[None, "", " ", "null", "7", '"text"', "<html></html>", f"[{VALID_BODY}]"],
    *[
        VALID_BODY[:-1],
        VALID_BODY[:-2],
        VALID_BODY[:40],
        VALID_BODY + "}",
        VALID_BODY + " junk",
        VALID_BODY + VALID_BODY,
        VALID_BODY + ",",
    ],
    *[
        VALID_BODY.replace('"', "'"),
        '{"items": [tru], "more": 1}',
        '{"items": [], "n": NaN}',
    ],
    *[
        VALID_BODY + ',"x":1',
        VALID_BODY + ',"closed":true} <html>',
        '{},"page":' + VALID_BODY,
        "[]",
    ],
    *[
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY + ",7",
        VALID_BODY + '],"x":[1',
        VALID_BODY + "]}",
        VALID_BODY + ',{"x":[1',
    ],
]
EMPTY_BODIES = [
    "{}",
    ' {"items": []}\n',
    '{"items": null}',
    '{"items": 3}',
    '{"error": {}}',
]


def collect_rejects(spark, layout, records):
    parsed_df = pages.parse_pages(table(spark, layout.source, records), layout)
    return rows(
        pages.select_rejects(parsed_df, layout), "page_id", "item_pos", "reason"
    )


@pytest.mark.parametrize(
    "layout", [pages.SEARCH_PAGE, pages.VIDEO_PAGE, pages.COMMENT_PAGE]
)
def test_page_body_must_be_single_valid_json_object(spark, layout):
    records = [
        make_page(page_id, body=body)
        for page_id, body in enumerate(BAD_BODIES + EMPTY_BODIES)
    ]
    expected = [(page_id, None, "bad_json") for page_id in range(len(BAD_BODIES))]
    assert collect_rejects(spark, layout, records) == expected
    parsed_df = pages.parse_pages(table(spark, layout.source, records), layout)
    assert pages.select_valid_records(parsed_df, layout).isEmpty()


@pytest.mark.parametrize(
    ("layout", "forbidden"),
    [(pages.COMMENT_PAGE, "comments_disabled"), (pages.SEARCH_PAGE, "request_failed")],
)
def test_http_status_takes_precedence_over_body(spark, layout, forbidden):
    records = [
        make_page(n, body=VALID_BODY, http_status=status)
        for n, status in enumerate([403, 500, None])
    ]
    reasons = [reason for *_, reason in collect_rejects(spark, layout, records)]
    assert reasons == [forbidden, "request_failed", "request_failed"]


def test_invalid_items_are_rejected_individually_with_original_positions(spark):
    malformed = [
        None,
        "text",
        7,
        [],
        {"id": "flat"},
        {**search_item("x"), "snippet": ["list"]},
    ]
    items = [
        search_item("a"),
        search_item(None),
        *malformed,
        {**search_item("b"), "etag": {}},
    ]
    hits = pages.flatten_search_pages(
        table(spark, "search_pages", [make_page(1, items)])
    )
    assert rows(hits, "item_pos", "video_id", "description") == [
        (0, "a", ""),
        (8, "b", ""),
    ]
    expected = [(1, position, "missing_field") for position in range(1, 8)]
    assert collect_rejects(spark, pages.SEARCH_PAGE, [make_page(1, items)]) == expected


def test_body_truncated_at_any_offset_is_bad_json(spark):
    body = json.dumps(
        {"items": [comment_item("c"), ["odd"]], "nextPageToken": "more", "n": 12}
    )
    records = [make_page(length, body=body[:length]) for length in range(len(body))]
    expected = [(length, None, "bad_json") for length in range(len(body))]
    assert collect_rejects(spark, pages.COMMENT_PAGE, records) == expected


def test_video_defaults_and_counters(spark):
    invalid_counts = ["", "1.2K", " 5", "5.0", "٣", "9223372036854775808"]
    items = [
        video_item("bare"),
        video_item(
            "big", statistics={"viewCount": "5000000000"}, snippet={"tags": [*"bab"]}
        ),
        *(
            video_item("junk", statistics={"likeCount": value})
            for value in invalid_counts
        ),
        {"id": "both faults", "statistics": {"viewCount": "n/a"}},
    ]
    videos = pages.flatten_video_pages(
        table(spark, "video_pages", [make_page(1, items)])
    )
    assert rows(videos, "video_id", "title", "tags", "view_count", "like_count") == [
        ("bare", None, [], 0, 0),
        ("big", None, ["b", "a", "b"], 5_000_000_000, 0),
    ]
    reasons = [
        reason
        for *_, reason in collect_rejects(
            spark, pages.VIDEO_PAGE, [make_page(1, items)]
        )
    ]
    assert reasons == ["bad_counter"] * len(invalid_counts) + ["missing_field"]


def test_comment_text_is_unchanged_except_for_json_unescaping(spark):
    texts = ["", ' "quoted"\\ \n\t\u0000 😀 ', "{}"]
    items = [comment_item(f"c{i}", text) for i, text in enumerate(texts)]
    comments = pages.flatten_comment_pages(
        table(spark, "comment_pages", [make_page(1, items)])
    )
    assert column(comments, "text") == texts
