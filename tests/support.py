"""Helpers for building small synthetic test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlens.plans.catalog import with_shared_views
from threadlens.sources import schemas

START = datetime(2024, 1, 1, tzinfo=UTC)


def make_datetime(**after) -> datetime:
    return START + timedelta(**after)


def make_iso_timestamp(**after) -> str:
    return make_datetime(**after).isoformat().replace("+00:00", "Z")


def comment(comment_id: str, text: str | None = "hello", **fields) -> dict:
    defaults = {
        "video_id": "v",
        "author": "ann",
        "like_count": 0,
        "published_at": make_iso_timestamp(),
    }
    return {
        **defaults,
        "fetched_at": make_datetime(),
        "comment_id": comment_id,
        "text": text,
        **fields,
    }


def video(video_id: str, **fields) -> dict:
    defaults = {
        "title": "A title",
        "published_at": make_iso_timestamp(),
        "channel_id": "ch",
        "view_count": 1,
    }
    return {**defaults, "fetched_at": make_datetime(), "video_id": video_id, **fields}


def search_item(video_id: str | None) -> dict:
    snippet = {
        "title": "t",
        "description": "",
        "channelId": "ch",
        "channelTitle": "Channel",
    }
    return {
        "id": {"videoId": video_id},
        "snippet": {**snippet, "publishedAt": make_iso_timestamp()},
    }


def video_item(video_id: str | None, **parts) -> dict:
    return {
        "id": video_id,
        "contentDetails": {"duration": "PT1M", "definition": "hd"},
        **parts,
    }


def comment_item(comment_id: str | None, text: str | None = "hello", **fields) -> dict:
    defaults = {
        "authorDisplayName": "ann",
        "likeCount": 1,
        "publishedAt": make_iso_timestamp(),
    }
    snippet = {**defaults, "textDisplay": text, **fields}
    return {"id": comment_id, "snippet": {"topLevelComment": {"snippet": snippet}}}


def make_page(
    page_id: int, items: list | None = None, token: str | None = None, **fields
) -> dict:
    """Build a raw page record with the columns of all three page tables."""
    body = {"items": items or []} | ({} if token is None else {"nextPageToken": token})
    defaults = {
        "search_phrase": "news",
        "search_year": 2024,
        "video_id": "v",
        "page_no": 1,
    }
    response = {
        "fetched_at": make_datetime(),
        "http_status": 200,
        "body": json.dumps(body),
    }
    return {"page_id": page_id, **defaults, **response, **fields}


def _to_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the records using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(schemas.TABLE_SCHEMAS[name], records))


def create_df(spark: SparkSession, ddl: str, data: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in data))
    )


def create_text_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "text string", zip(values))


def write_file(path: Path, name: str, records: Iterable[dict]) -> None:
    """Write the records to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schemas.TABLE_SCHEMAS[name], records), path)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every source table to Parquet, leaving those not in `tables` empty."""
    for name in schemas.TABLE_SCHEMAS:
        write_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def _sort_key(row: tuple) -> list:
    return [(value is not None, _normalize_sort_value(value)) for value in row]


def _normalize_sort_value(value):
    if isinstance(value, float):
        return float(f"{value:.9f}")
    return repr(value) if value is None or isinstance(value, (list, dict)) else value


def collect_ordered_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, nulls first."""
    return sorted(
        collect_ordered_rows(result.select(list(columns)) if columns else result),
        key=_sort_key,
    )


def column(result: DataFrame, name: str) -> list:
    return [value for (value,) in rows(result, name)]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the shared views available and return its sorted rows."""
    return rows(run_sql(data_dir, with_shared_views(statement)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = result.toArrow()
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
