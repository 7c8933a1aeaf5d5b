"""Tests for file I/O, stored tables and the shared folder. All records are synthetic."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull

from tests.support import (
    comment,
    create_df,
    make_datetime,
    rows,
    session_settings,
    table,
    video,
    write_file,
    write_tables,
)
from threadlens.errors import (
    MissingInputError,
    NoSharedFolderError,
    OutputConflictError,
)
from threadlens.jobs import datasets
from threadlens.sources import files, schemas
from threadlens.sources.filesystem import Location
from threadlens.sources.tables import Tables
from threadlens.sources.versioned import TOMBSTONE_COL, VersionedTable
from threadlens.sources.workspace import (
    materialize,
    generate_folder_path,
    scratch_folder,
)

VIDEOS = [
    video(
        "a",
        title=' "q"\\\r\n\u2028\x00😀 ',
        tags=["b", "", None, "b"],
        view_count=2**62,
    ),
    video(
        "b",
        title="",
        tags=[],
        published_at="unknown",
        fetched_at=make_datetime(microseconds=1),
    ),
    *[video("c", title=None, tags=None, view_count=None)] * 2,
]


@pytest.mark.parametrize("fmt", files.FORMATS)
def test_write_overwrites_output_and_preserves_values(spark, tmp_path, fmt):
    videos = table(spark, "videos", VIDEOS)
    files.write_table(table(spark, "videos", [video("earlier")]), str(tmp_path), fmt)
    assert rows(files.write_table(videos, str(tmp_path), fmt)) == rows(videos)


@pytest.mark.parametrize("name", ["thesis.txt", "part-one.txt", "year=2020/thesis.txt"])
def test_write_does_not_overwrite_unmanaged_folder(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("precious")
    for _ in range(2):
        with pytest.raises(OutputConflictError, match=name.split("/")[0]):
            files.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


def test_failed_write_can_be_retried(spark, tmp_path):
    files.write_table(spark.range(1), str(tmp_path))
    failing_df = spark.range(1).selectExpr(
        "if(id < 0, id, raise_error('on purpose')) id"
    )
    with pytest.raises(Exception, match="on purpose"):
        files.write_table(failing_df, str(tmp_path))
    assert rows(files.write_table(spark.range(2), str(tmp_path))) == [(0,), (1,)]


def test_json_array_format_writes_one_indented_array_per_file(spark, tmp_path):
    files.write_table(table(spark, "videos", VIDEOS), str(tmp_path), files.JSON_ARRAYS)
    contents = [path.read_text("utf-8") for path in tmp_path.glob("part-*")]
    assert sum(len(json.loads(content)) for content in contents) == len(VIDEOS)
    assert all('\n  "video_id"' in content for content in contents)


def test_exported_comments_include_null_fields(spark, tmp_path):
    datasets.export_comments(
        table(spark, "video_comments", [comment("c", None)]), str(tmp_path)
    )
    [line] = [
        line
        for path in tmp_path.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert list(json.loads(line)) == schemas.COMMENT.names


def test_import_fills_missing_fields_and_overwrites_all_partitions(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "table"
    source.mkdir()
    (source / "empty.json").write_text("[]")
    for published_at in ("2019-05-01T00:00:00Z", "2020-05-01T00:00:00Z"):
        records = [
            {"video_id": "a", "published_at": published_at},
            {"video_id": "b", "extra": 1},
        ]
        (source / "sparse.json").write_text(json.dumps(records, indent=4))
        stored_df = datasets.import_video_files(spark, str(source), str(target))
    assert stored_df.columns == [*schemas.VIDEO.names, "year"]
    assert rows(stored_df, "video_id", "tags", "year") == [
        ("a", None, 2020),
        ("b", None, None),
    ]
    assert (target / "year=2020").is_dir()


def test_malformed_json_fails_fast(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"video_id": "a"}, {"video')
    with pytest.raises(Exception, match="FAILFAST"):
        files.read_table(
            spark, str(tmp_path), schemas.VIDEO, files.JSON_ARRAYS
        ).collect()


def test_batches_are_appended_by_column_name(spark, tmp_path):
    first_df = table(spark, "video_comments", [comment("c1", "one")])
    second_df = table(spark, "video_comments", [comment("c2", "two")])
    datasets.append_comment_batches(str(tmp_path), first_df)
    reordered_df = second_df.select(*reversed(second_df.columns))
    stored_df = datasets.append_comment_batches(str(tmp_path), reordered_df, first_df)
    assert rows(stored_df) == rows(first_df) * 2 + rows(second_df)


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="Table videos is missing"):
        tables.read("videos")
    table(spark, "videos", VIDEOS).drop("tags").write.parquet(
        str(tmp_path / "videos.parquet")
    )
    with pytest.raises(MissingInputError, match="lacks the columns tags"):
        tables.read_checked("videos")


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    single_file = Tables(
        spark, write_tables(tmp_path / "single", {"videos": VIDEOS * cores})
    )
    single_file.read("videos").repartition(cores).write.parquet(
        str(tmp_path / "videos.parquet")
    )
    multi_file = Tables(spark, str(tmp_path))
    assert 2 * single_file.spread("videos").rdd.getNumPartitions() >= cores
    assert (
        "Repartition"
        not in multi_file.spread("videos")._jdf.queryExecution().toString()
    )


def test_file_count_excludes_metadata_files(spark, tmp_path):
    write_file(tmp_path / "_table" / "year=2024" / "part.parquet", "videos", VIDEOS)
    write_file(tmp_path / "_table" / "_spark_metadata" / "0", "videos", VIDEOS)
    assert Location(spark, f"{tmp_path}/_table").count_files(enough=5) == 1


def fake_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_workspace_path_is_under_configured_shared_folder():
    assert generate_folder_path(
        fake_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/thr")


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(NoSharedFolderError):
        generate_folder_path(fake_session("yarn", None), "x")


def test_scratch_folder_cleanup_deletes_only_its_own_tables(spark):
    with scratch_folder(spark) as scratch:
        materialized_df = materialize(materialize(spark.range(3), scratch))
        assert Location(spark, scratch).names()
    assert not Location(spark, scratch).exists()
    assert rows(materialized_df) == [(0,), (1,), (2,)]


SCHEMA = "key string, value int"


def make_changes(spark, *changes):
    """Build a change set for a versioned table, marking null values as tombstones."""
    return create_df(spark, SCHEMA, changes).withColumn(TOMBSTONE_COL, isnull("value"))


@pytest.mark.parametrize(("merge_every", "bucket_by"), [(2, ["key"]), (20, [])])
def test_versioned_table_applies_upserts_and_deletes(
    spark, tmp_path, merge_every, bucket_by
):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], merge_every, bucket_by
    )
    reader = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert rows(reader.read()) == []
    versioned_table.commit(make_changes(spark, ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    versioned_table.commit(make_changes(spark, ("a", 2), ("b", None), (None, 2)))
    versioned_table.commit(make_changes(spark))
    versioned_table.commit(make_changes(spark, ("a", None), ("b", 4), ("d", 4)))
    assert rows(reader.read()) == [(None, 2), ("b", 4), ("c", 1), ("d", 4)]
    keys_df = create_df(spark, "key string", [("a",), ("b",), (None,)])
    assert rows(versioned_table.read_matching(keys_df)) == [(None, 2), ("b", 4)]
    assert len(versioned_table.live_folders()) <= merge_every


def test_partial_compaction_preserves_tombstones_and_older_rows(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], merge_every=2
    )
    for change in [("a", 1), ("b", 1), ("c", 1), ("d", 1), ("a", None), ("b", 2)]:
        versioned_table.commit(make_changes(spark, change))
    assert [folder[:13] for folder in versioned_table.live_folders()] == [
        "000003-000000",
        "000005-000004",
    ]
    assert rows(versioned_table.read()) == [("b", 2), ("c", 1), ("d", 1)]
    assert rows(versioned_table.changes(3)) == [("d", 1)]


def test_append_only_table_supports_compaction_and_overwrite(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, merge_every=2)
    for _ in range(5):
        versioned_table.commit(make_changes(spark, ("a", 1)))
    assert (len(versioned_table.live_folders()), rows(versioned_table.read())) == (
        2,
        [("a", 1)] * 5,
    )
    versioned_table.replace(make_changes(spark, ("b", 1)))
    for _ in range(2):
        versioned_table.commit(make_changes(spark, ("c", 1)))
    assert rows(versioned_table.read()) == [("b", 1), ("c", 1), ("c", 1)]


def test_read_matching_prunes_buckets(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "id bigint", ["id"], bucket_by=["id"]
    )
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, multi_file_conf):
        versioned_table.commit(spark.range(200_000))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = versioned_table.read_matching(spark.range(12))
        assert len(matched_df.collect()) == 12
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000 / 4


def test_commit_is_visible_only_after_marker_is_written(spark, tmp_path, monkeypatch):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    versioned_table.commit(make_changes(spark, ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Location, "write_text")
        versioned_table.commit(make_changes(spark, ("a", 2), ("lost", 2)))
    assert rows(versioned_table.read()) == [("a", 1)]
    versioned_table.commit(make_changes(spark, ("a", 3)))
    assert rows(versioned_table.read()) == [("a", 3)]
