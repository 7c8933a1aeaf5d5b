"""Schema definitions for the collector's records and the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _build_schema(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


VIDEO = _build_schema(
    video_id=_TEXT,
    title=_TEXT,
    description=_TEXT,
    published_at=_TEXT,
    channel_title=_TEXT,
    channel_id=_TEXT,
    tags=ArrayType(_TEXT),
    view_count=_LONG,
    like_count=_LONG,
    comment_count=_LONG,
    duration=_TEXT,
    definition=_TEXT,
)
COMMENT = _build_schema(
    video_id=_TEXT,
    comment_id=_TEXT,
    author=_TEXT,
    text=_TEXT,
    like_count=_LONG,
    published_at=_TEXT,
)
SEARCH_HIT = _build_schema(
    video_id=_TEXT,
    title=_TEXT,
    description=_TEXT,
    published_at=_TEXT,
    channel_id=_TEXT,
    channel_title=_TEXT,
)

FETCHED_VIDEO = _build_schema(*VIDEO, fetched_at=_TIME)
FETCHED_COMMENT = _build_schema(*COMMENT, fetched_at=_TIME)

_RESPONSE_FIELDS = {"fetched_at": _TIME, "http_status": _INT, "body": _TEXT}

TABLE_SCHEMAS = {
    "videos": FETCHED_VIDEO,
    "video_comments": FETCHED_COMMENT,
    "search_hits": SEARCH_HIT,
    "comment_labels": _build_schema(
        comment_id=_TEXT, hand_stance=_TEXT, hand_tone=_TEXT, fold=_TEXT
    ),
    "search_pages": _build_schema(
        page_id=_LONG,
        search_phrase=_TEXT,
        search_year=_INT,
        page_no=_INT,
        **_RESPONSE_FIELDS
    ),
    "video_pages": _build_schema(page_id=_LONG, **_RESPONSE_FIELDS),
    "comment_pages": _build_schema(
        page_id=_LONG, video_id=_TEXT, page_no=_INT, **_RESPONSE_FIELDS
    ),
    "stop_words": _build_schema(word=_TEXT),
    "sentiment_lexicon": _build_schema(word=_TEXT, kind=_TEXT, weight=DoubleType()),
    "theme_keywords": _build_schema(keyword=_TEXT, theme=_TEXT),
}
