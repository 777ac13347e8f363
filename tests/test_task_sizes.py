"""Tests that listings are split into tasks by data size rather than core count. All test data is synthetic."""

import re
import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stayledger.models import marts, star
from stayledger.models.derived import load_models
from stayledger.plans import incremental
from stayledger.plans.queries import _replay_loads
from stayledger.settings import AS_OF
from stayledger.sources.warehouse import Warehouse
from tests.markets import month, make_listing_row, write_edge_case_market, write_tables
from tests.support import physical_plan

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def large_market(tmp_path_factory) -> str:
    """Write listings with enough row groups to be split across several tasks in the ``one_core`` session."""
    source_dir = write_edge_case_market(tmp_path_factory.mktemp("large-market"), seed=2)
    rows = [
        make_listing_row(i * 7919, month(i % 2), 1 + i / 4, host_id=i % 97)
        for i in range(ROW_COUNT)
    ]
    path = f"{write_tables(source_dir, listings_raw=rows)}/listings_raw.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    return source_dir


@pytest.fixture
def one_core(spark):
    """Create a session in which Spark's built-in partitioning would put all of ``large_market`` in one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.stayledger.taskBytes", "32k")
    return session


def assert_write_split_across_tasks(files) -> None:
    """Assert that all rows were written and no task sorted and wrote more than a third of them."""
    rows_per_task = Counter()
    for file in files:
        rows_per_task[re.match(r"part-\d+", Path(file).name)[0]] += pq.read_metadata(
            file
        ).num_rows
    assert rows_per_task.total() == ROW_COUNT
    assert max(rows_per_task.values()) <= ROW_COUNT / 3


def test_table_written_by_one_task_is_read_by_multiple_tasks(one_core):
    df = one_core.range(ROW_COUNT, numPartitions=1).selectExpr("md5(string(id)) AS key")
    stored_df = Warehouse.sandbox(one_core).write("gold.keys", df)
    assert (
        max(Counter(stored_df.selectExpr("spark_partition_id()").collect()).values())
        <= ROW_COUNT / 3
    )


def test_smaller_session_max_partition_bytes_is_preserved(one_core, large_market):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    Warehouse(one_core, large_market).source("listings_raw")
    assert one_core.conf.get("spark.sql.files.maxPartitionBytes") == "8k"


def test_monthly_write_of_large_table_avoids_extra_shuffle(
    one_core, large_market, capsys
):
    plan = physical_plan(
        star.repartition_for_monthly_write(
            load_models(one_core, large_market).latest()
        ),
        capsys,
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_mart_refresh_splits_fact_write_across_tasks(one_core, large_market):
    warehouse = Warehouse.sandbox(one_core, large_market)
    incremental.refresh_area_mart(warehouse, AS_OF)
    assert_write_split_across_tasks(warehouse.read(incremental.FACT_TABLE).inputFiles())


def require_concurrent_writes(df, output_dir: str):
    """Coalesce ``df`` into one task that fails unless two files are created under ``output_dir`` before its input ends."""

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(Path(output_dir).rglob("part-*.parquet"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.1)

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df.coalesce(1).mapInArrow(yield_then_wait_for_files, df.schema)


def test_mart_refresh_splits_host_join_across_tasks_despite_one_shuffle_partition(
    one_core, large_market, monkeypatch
):
    one_core.conf.set("spark.sql.shuffle.partitions", "1")
    one_core.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_weigh_by_host = marts.weigh_by_host
    rows_per_task = Counter()

    def weigh_by_host_spy(fact_df, hosts_df):
        weighted_df = original_weigh_by_host(fact_df, hosts_df)
        rows_per_task.update(
            row.task
            for row in weighted_df.selectExpr(
                "spark_partition_id() AS task", "*"
            ).collect()
        )
        return weighted_df

    monkeypatch.setattr(marts, "weigh_by_host", weigh_by_host_spy)
    incremental.refresh_area_mart(Warehouse.sandbox(one_core, large_market), AS_OF)
    assert rows_per_task.total() == ROW_COUNT
    assert max(rows_per_task.values()) <= ROW_COUNT / 3
    assert (
        one_core.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


@pytest.fixture(scope="module")
def many_sources(tmp_path_factory) -> str:
    """Write one row group with more source files than a task's open-file limit. Half the rows are duplicates of one row."""
    rows = [
        make_listing_row(i, month(0), source_file=f"{i % 110}.csv")
        for i in range(ROW_COUNT // 2)
    ]
    rows += [make_listing_row(None, None)] * (ROW_COUNT // 2)
    return write_tables(
        write_edge_case_market(tmp_path_factory.mktemp("many-sources"), seed=2),
        listings_raw=rows,
    )


def test_replay_splits_row_group_with_many_source_files_across_tasks(
    one_core, many_sources
):
    warehouse = Warehouse.sandbox(one_core, many_sources)
    for _ in _replay_loads(warehouse, datetime(2021, 6, 1)):
        assert_write_split_across_tasks(warehouse.source("listings_raw").inputFiles())


def test_input_clustered_by_source_file_is_not_shuffled(one_core, tmp_path):
    df = one_core.range(ROW_COUNT, numPartitions=4).selectExpr(
        "string(id DIV 50) AS source_file"
    )
    assert (
        Warehouse(one_core, str(tmp_path))
        .table("bronze.files", "source_file")
        .spread(df)
        is df
    )
