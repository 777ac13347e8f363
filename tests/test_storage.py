from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stayledger.session import materialize, run_concurrently, new_scratch_path
from stayledger.sources.warehouse import Warehouse
from tests.markets import make_listing_row, write_tables
from tests.support import collect_column, list_file_names


def ids(table):
    return sorted(collect_column(table.read(), "id"))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("gold.numbers")
    table.overwrite(spark.range(3), step=1)
    with pytest.raises(Exception, match="no good"):
        table.overwrite(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "no good").isNull()),
            step=2,
        )
    assert (ids(table), table.version().progress) == ([0, 1, 2], {"step": 1})


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, warehouse):
    before_df = warehouse.write("gold.numbers", spark.range(2))
    after_df = warehouse.write(
        "gold.numbers", before_df.withColumn("id", F.col("id") + 10)
    )
    assert (
        sorted(collect_column(before_df, "id")),
        sorted(collect_column(after_df, "id")),
    ) == ([0, 1], [10, 11])


def test_commit_rejects_stale_version(spark, warehouse):
    table = warehouse.table("gold.numbers")
    stale_version = table.version()
    table.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(stale_version, "id bigint", {})


def test_current_version_tracks_latest_commit(warehouse):
    table = warehouse.table("gold.numbers")
    for version_number in range(10):
        assert table.edition() == version_number
        table.commit(table.version(), "id bigint", {})


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("gold.numbers", F.col("id") % 2)
    table.overwrite(spark.range(4))
    folders_before = table.version().folders
    table.merge(
        spark.range(5, 6), lambda existing_df, new_df: existing_df.union(new_df)
    )
    assert ids(table) == [0, 1, 2, 3, 5]
    assert [
        folders_before[partition] == table.version().folders[partition]
        for partition in "01"
    ] == [True, False]
    assert table.unused_folders() == [
        f"{table.path}/data/{folder}" for folder in folders_before["1"]
    ]


def test_hashed_keys_compress_to_under_20_bytes_each(spark, warehouse):
    warehouse.write(
        "gold.keys", spark.range(20_000).selectExpr("md5(string(id)) AS key")
    )
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 20_000 * 20
    )


def test_sandbox_does_not_modify_base_sources(spark, tmp_path):
    sandbox = Warehouse.sandbox(
        spark, write_tables(tmp_path, listings_raw=[make_listing_row(1, "2020-05-10")])
    )
    sandbox.own_source("listings_raw").append(sandbox.source("listings_raw"))
    assert (
        sandbox.source("listings_raw").count(),
        sandbox.base.source("listings_raw").count(),
    ) == (2, 1)
    assert list_file_names(tmp_path) == ["listings_raw.parquet"]


def test_missing_source_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="listings_raw"):
        warehouse.source("listings_raw")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(1), "test").inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(4 // divisor), [0, 1, 2])
    assert sorted(results) == [2, 4]
