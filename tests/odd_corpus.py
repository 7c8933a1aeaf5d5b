"""A small corpus of edge-case rows. All texts, accounts and malformed pages are synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary cases are common.
The data is skewed: one video, one author and one text each account for about a third of the comments.
"""

import json
import random

from tests.support import (
    comment_item,
    make_datetime,
    make_page,
    search_item,
    make_iso_timestamp,
    video_item,
)

LEXICON = [
    ("good", "polarity", 0.6),
    ("great", "polarity", 0.9),
    ("bad", "polarity", -0.6),
    ("terrible", "polarity", -1.0),
    ("very", "intensifier", 1.5),
    ("slightly", "intensifier", 0.5),
    ("not", "negator", -0.5),
    ("dont", "negator", -0.5),
]
STOP_WORDS = ["the", "a", "is", "to", "with", "not", "don't"]
THEMES = [
    ("news", "Media"),
    ("the map", "History"),
    ("aid", "Relief"),
    ("aid", "Health"),
]

_TEXT_FRAGMENTS = [
    *"Gaza IDF I.D.F. midfield zionist GENOCIDE preoccupation #FreePalestine".split(),
    *"good GREAT bad terrible very slightly not don't the a is news aid said map 2023".split(),
    *[
        "free palestine",
        "stand with Israel",
        "right to defend",
        "the map",
        "not very bad",
    ],
    *[
        "café",
        "سلام",
        "שלום",
        "😀",
        "\u212a",
        "𝒜",
        '"quoted"',
        "back\\slash",
        "\x00",
        "\u2028",
    ],
]
_SEPARATORS = [" "] * 12 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\x0b",
    "\x0c",
    "\u00a0",
    ", ",
    "-",
    "",
]
_CAMPAIGN_TEXT = "Share this very good news today"
_TEXTS = [
    None,
    "",
    " ",
    " \n ",
    "123",
    "share THIS very  good news, today!",
    "one two three four",
]
_BAD_TIMES = [
    *[
        None,
        "",
        "unknown",
        "2023-02-30T10:00:00Z",
        "31/12/2020 23:59",
        "0000-00-00T00:00:00Z",
    ],
    *[
        "2024-1-05T10:00:00Z",
        " 2024-01-05T10:00:00Z",
        "2024-01-05",
        "2024-01-05T10:00:00",
    ],
    *["2024-01-05 10:00:00Z", "2024-01-05T25:00:00Z", "2024-01-05T10:00:00Z\n"],
]
_EDGE_TIMES = [
    *["2023-01-01T00:00:00Z", "2023-12-31T23:59:59Z", "2023-12-31T23:59:59.500Z"],
    *[
        "2023-12-31T20:00:00-08:00",
        "2024-01-01T02:00:00+05:30",
        "2013-12-31T23:59:59.000Z",
    ],
]
_VIDEO_IDS = [f"v{number}" for number in range(30)] + ["V1", "é", "😀", "～"]
_AUTHORS = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "😀",
    "～",
    *(f"a{number}" for number in range(25)),
]
_COUNTS = [None, 0, 0, 1, 1, 5, 5, 120, 5_000_000_000]
_DURATIONS = [
    None,
    "",
    "P0D",
    "PT",
    "4:13",
    "PT3M59S",
    "PT4M",
    "PT1200S",
    "PT20M1S",
    "P1DT2H5S",
]
_TAGS = [
    "news",
    "News",
    " news ",
    "",
    " ",
    None,
    "ÉTÉ",
    "été",
    "aid",
    "map",
    "😀",
    "～",
]


class _RecordGenerator(random.Random):
    def mostly(self, default, alternatives: list, alternative_prob: float = 0.15):
        return (
            self.choice(alternatives) if self.random() < alternative_prob else default
        )

    def text(self) -> str | None:
        fragments = self.choices(_TEXT_FRAGMENTS, k=self.randint(1, 12))
        generated_text = "".join(
            fragment + self.choice(_SEPARATORS) for fragment in fragments
        )
        return self.mostly(self.mostly(generated_text, _TEXTS), [_CAMPAIGN_TEXT], 0.33)

    def time(self) -> str | None:
        days = self.choice(
            [-400, -365, -31, -30, -7, -1, 0, 0, 0, 1, 7, 30, 31, 60, 365, 366]
        )
        timestamp = make_iso_timestamp(
            days=days, seconds=self.choice([0, 0, 1, 600, 601, 1800, 3600, 3601, 21600])
        )
        return self.mostly(timestamp, _BAD_TIMES + _EDGE_TIMES)

    def comment(self) -> dict:
        return {
            "video_id": self.mostly(
                self.choice([*_VIDEO_IDS[:25], "unknown"]), ["v0"], 0.33
            ),
            "author": self.mostly(self.choice(_AUTHORS), ["ann"], 0.33),
            "text": self.text(),
            "like_count": self.choice([*_COUNTS, -3]),
            "published_at": self.time(),
        }

    def video(self) -> dict:
        return {
            "title": self.choice(
                [None, "ISRAEL and Palestine", "Gaza conflict", self.text()]
            ),
            "description": self.choice(
                [None, "", "The Israel-Palestine conflict", "a conflict"]
            ),
            "published_at": self.time(),
            "channel_title": self.choice(
                [None, "", "News", "news", "News ", *"ABCDEFGH"]
            ),
            "channel_id": self.choice([None, "", "😀", "～", *"abcdefghijkl"]),
            "tags": self.mostly(self.choices(_TAGS, k=self.randint(0, 7)), [None]),
            "view_count": self.choice(_COUNTS),
            "like_count": self.choice(_COUNTS),
            "comment_count": self.choice(_COUNTS),
            "duration": self.choice(_DURATIONS),
            "definition": self.choice([None, "hd", "HD", "sd"]),
        }

    def fetches(self, id_column: str, ids: list[str], generate_snapshot) -> list[dict]:
        """Generate one to three snapshots per record, duplicate some, and shuffle the result."""
        snapshots = [
            {
                **generate_snapshot(),
                id_column: record_id,
                "fetched_at": make_datetime(microseconds=micros),
            }
            for record_id in ids
            for micros in self.sample([0, 1, 10**9, 10**12], self.choice([1, 1, 2, 3]))
        ]
        with_duplicates = snapshots + self.sample(snapshots, len(snapshots) // 10)
        return self.sample(with_duplicates, len(with_duplicates))

    def search_item(self) -> dict:
        return self.mostly(
            search_item(self.choice(_VIDEO_IDS)), [search_item(None), {}, None]
        )

    def video_item(self) -> dict:
        counts = ["0", "7", "-1", "5000000000", None]
        malformed_counts = ["", "1.2K", " 5", "9223372036854775808"]
        views = self.mostly(self.choice(counts), malformed_counts)
        snippet = {
            "title": self.text(),
            "publishedAt": self.time(),
            "channelTitle": "News",
        }
        parts = {"snippet": snippet, "statistics": {"viewCount": views}}
        item = video_item(self.choice([*_VIDEO_IDS, "new"]), **self.mostly(parts, [{}]))
        return self.mostly(item, [video_item(None), {"id": "v1"}, "text"])

    def comment_item(self) -> dict:
        likes = self.mostly(3, [None, "many", 1.5, 2**63, True])
        comment_id = f"c{self.randint(300, 500)}"
        item = comment_item(
            comment_id, self.text(), likeCount=likes, publishedAt=self.time()
        )
        return self.mostly(
            item, [comment_item(None), {"id": "c1", "snippet": "gone"}, 7], 0.05
        )

    def pages(self, generate_item) -> list[dict]:
        raw_pages = []
        for page_id in range(60):
            items = [generate_item() for _ in range(self.randint(0, 6))]
            token = self.choice([None, "", "more"])
            body = json.dumps({"items": items * 2, "nextPageToken": token})
            malformed_bodies = [
                None,
                "",
                "<html>",
                "[]",
                "null",
                "{}",
                body[:-1],
                body[:-9],
                body + "x",
            ]
            page_fields = {
                "search_year": self.choice([2013, 2014, 2025, 2026]),
                "video_id": self.choice(_VIDEO_IDS),
                "page_no": self.randint(1, 3),
                "fetched_at": make_datetime(
                    microseconds=self.choice([0, 1, 10**9, 10**13])
                ),
                "http_status": self.mostly(200, [None, 403, 403, 404, 500]),
                "body": self.mostly(body, malformed_bodies, 0.25),
            }
            raw_pages.append(make_page(page_id, **page_fields))
        return raw_pages


def build_word_list_tables() -> dict[str, list[dict]]:
    return {
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "sentiment_lexicon": [
            dict(zip(("word", "kind", "weight"), entry)) for entry in LEXICON
        ],
        "theme_keywords": [
            {"keyword": word, "theme": theme} for word, theme in THEMES * 2
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    labels = [
        {
            "comment_id": f"c{number}",
            "hand_stance": generator.choice(
                [None, "Neutral", "Pro-Israel", "Pro-Palestine", "Unsure"]
            ),
            "hand_tone": generator.choice(
                [None, "negative", "neutral", "positive", "mixed"]
            ),
            "fold": generator.choice(["train", "train", "test"]),
        }
        for number in range(200, 420)
    ]
    hits = [{"video_id": generator.choice([*_VIDEO_IDS, "lost"])} for _ in range(30)]
    return {
        "video_comments": generator.fetches(
            "comment_id", [f"c{n}" for n in range(400)], generator.comment
        ),
        "videos": generator.fetches("video_id", _VIDEO_IDS, generator.video),
        "search_hits": [{**hit, "published_at": generator.time()} for hit in hits],
        "comment_labels": labels,
        "search_pages": generator.pages(generator.search_item),
        "video_pages": generator.pages(generator.video_item),
        "comment_pages": generator.pages(generator.comment_item),
        **build_word_list_tables(),
    }
