"""Tests that jobs avoid unnecessary shuffles, sorts and copies of wide rows."""

import re
from pathlib import Path
from time import monotonic, sleep
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    local_path,
    reading,
    create_readings_df,
    collect_tuples,
)
from wearline.operators.features import compute_rolling_features
from wearline.operators.joins import semi_join_keys, anti_join_keys
from wearline.operators.selection import get_latest_readings
from wearline.plans import marts
from wearline.queries.ingest import load_staging_upsert
from wearline.schema import FEATURES, READING_KEY, RAW, SPLITS
from wearline.session import BROADCAST_ROWS_CONF, session_settings
from wearline.sources.dataset import STAGED_ROWS, read_readings, create_working_copy

pytestmark = pytest.mark.usefixtures("cluster_sized")


@pytest.fixture
def fleet(spark):
    """Create synthetic readings that span 20 partitions."""
    records = [
        reading(engine_id, cycle, split, s2=600.0 + engine_id * cycle % 7)
        for engine_id in range(0, 40, 2)
        for cycle in range(1, 31)
        for split in SPLITS
    ]
    return create_readings_df(spark, records)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the query plan of every Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def checkpointed_columns(spark, monkeypatch):
    """Capture the column names of every checkpointed DataFrame."""
    columns = set()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return columns


@pytest.fixture
def staged(fleet):
    """Create one synthetic staged correction per series."""
    corrections_df = fleet.filter("cycle = 3").withColumnRenamed(
        "ingested_at", "staged_at"
    )
    return corrections_df.withColumns(
        {"row_id": F.xxhash64(*READING_KEY), "s2": F.lit(1.0)}
    )


def _count_shuffled_rows(spark, action):
    """Count shuffle records written by ``action`` when the staged keys exceed the broadcast threshold."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    with session_settings(spark, {BROADCAST_ROWS_CONF: "20"}):
        action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def _count_column_shuffles(column, plans):
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


def _assert_files_are_sorted(df):
    for file in df.inputFiles():
        keys = pq.ParquetFile(local_path(file)).read(["engine_id", "cycle"])
        assert keys == keys.sort_by(
            [("engine_id", "ascending"), ("cycle", "ascending")]
        )


def test_feature_rebuild_shuffles_readings_once_and_never_shuffles_features(
    warehouse, fleet, written_plans
):
    warehouse.append(RAW.name, fleet)
    written_plans.clear()
    with session_settings(warehouse.spark, {BROADCAST_ROWS_CONF: "5000"}):
        marts.rebuild_features(warehouse)
    assert _count_column_shuffles("rstd_s2_20", written_plans) == 0
    assert _count_column_shuffles("s2", written_plans) == 1
    features_df = warehouse.read(FEATURES.name)
    assert_same_rows(
        features_df.drop("created_at"), compute_rolling_features(fleet), tolerance=0
    )
    _assert_files_are_sorted(features_df)


@pytest.mark.parametrize("limit", [0, 60, 5000])
def test_semi_and_anti_joins_handle_nulls_duplicates_and_mixed_key_types(spark, limit):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 7) AS key", "id")
    keys_df = spark.range(2000).selectExpr("int(nullif(id % 1000 * 4, 8)) AS key")
    with session_settings(spark, {BROADCAST_ROWS_CONF: str(limit)}):
        unshuffled_df, shuffled_df = anti_join_keys(df, keys_df, 2000)
        assert_same_rows(
            semi_join_keys(df, keys_df), df.join(keys_df, "key", "left_semi")
        )
    assert_same_rows(
        unshuffled_df.unionByName(shuffled_df), df.join(keys_df, "key", "left_anti")
    )
    assert limit == 0 or shuffled_df.count() < 60


def test_large_upsert_filters_existing_rows_without_shuffling_them(
    spark, warehouse, fleet, written_plans
):
    warehouse.append(RAW.name, fleet)
    written_plans.clear()
    with session_settings(spark, {BROADCAST_ROWS_CONF: "20"}):
        warehouse.upsert(RAW.name, fleet.filter("cycle = 3"), READING_KEY)
    assert "SortMergeJoin" not in "".join(written_plans)
    assert collect_tuples(warehouse.read(RAW.name)) == collect_tuples(fleet)


def test_feature_table_uses_zstd_compression(warehouse, fleet):
    warehouse.append(RAW.name, fleet.filter("engine_id = 0"))
    files = map(local_path, marts.rebuild_features(warehouse).inputFiles())
    assert {pq.read_metadata(f).row_group(0).column(20).compression for f in files} == {
        "ZSTD"
    }


def test_rolling_statistics_with_distant_repeats_are_stored_compactly(spark, warehouse):
    df = spark.range(0, 60_000, 1, 1).selectExpr("sin(id % 20000) AS rstd_s2_5")
    written_df = warehouse.overwrite("deviations", df)
    assert (
        sum(local_path(file).stat().st_size for file in written_df.inputFiles())
        < 30_000 * 8
    )
    assert_same_rows(written_df, df, tolerance=0)


def test_write_cleans_up_shuffle_files(spark, warehouse, fleet):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    warehouse.create("copy", fleet.schema, partition_by=READING_KEY)
    files_before = list_shuffle_files()
    warehouse.overwrite("copy", fleet)
    deadline = monotonic() + 10
    while list_shuffle_files() - files_before and monotonic() < deadline:
        sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_overlapping_session_settings_are_restored(spark):
    first, second = (
        session_settings(spark, {"spark.wearline.trial": "on"}) for _ in range(2)
    )
    for context in (first, second):
        context.__enter__()
    for context in (first, second):
        context.__exit__(None, None, None)
    assert spark.conf.get("spark.wearline.trial", None) is None


def test_fleet_wide_refresh_does_not_shuffle_features(
    spark, warehouse, fleet, written_plans, checkpointed_columns
):
    warehouse.append(RAW.name, fleet)
    marts.rebuild_features(warehouse)
    with session_settings(spark, {BROADCAST_ROWS_CONF: "5000"}):
        corrections_df = fleet.filter("cycle = 3").withColumn("s2", F.lit(1.0))
        upserted = warehouse.upsert(RAW.name, corrections_df, READING_KEY)
        assert marts.refresh_features(warehouse, upserted).count() == 40 * 20
    assert _count_column_shuffles("rstd_s2_20", written_plans) == 0
    assert "rstd_s2_20" not in checkpointed_columns
    refreshed_df = warehouse.read(FEATURES.name)
    assert_same_rows(
        refreshed_df.drop("created_at"),
        compute_rolling_features(warehouse.read(RAW.name)),
    )
    assert [
        count for _, count in collect_tuples(refreshed_df.groupBy("created_at").count())
    ] == [400, 800]
    _assert_files_are_sorted(refreshed_df)


def test_upsert_compacts_partitions_with_many_files(warehouse, fleet, monkeypatch):
    monkeypatch.setattr("wearline.sources.warehouse._MANY_FILES_PER_PARTITION", 3)
    for batch in range(3):
        warehouse.append(RAW.name, fleet.filter(f"cycle % 3 = {batch}"))
    warehouse.upsert(RAW.name, fleet.filter("cycle = 3"), READING_KEY)
    assert len(warehouse.read(RAW.name).inputFiles()) == 20
    assert_same_rows(warehouse.read(RAW.name), fleet)


def test_scratch_warehouse_deletes_replaced_partitions_and_preserves_source(
    spark, fleet, tmp_path
):
    fleet.write.parquet(str(tmp_path / f"{RAW.name}.parquet"))
    scratch = create_working_copy(spark, str(tmp_path), RAW.name, scratch=True)
    for predicate in ("cycle = 1", "cycle = 2", "engine_id = 4"):
        scratch.upsert(RAW.name, fleet.filter(predicate), READING_KEY)
    current_df = scratch.read(RAW.name)
    files_on_disk = set(local_path(scratch.root.path).rglob("*.parquet"))
    assert files_on_disk == set(map(local_path, current_df.inputFiles()))
    assert_same_rows(current_df, fleet)
    assert_same_rows(read_readings(spark, str(tmp_path)), fleet)


def test_get_latest_readings_avoids_sort_and_preserves_nulls(spark, plan_of):
    records = [reading(1, 2, s3=2.0), reading(1, 1, s2=1.0), reading(2, None, s2=3.0)]
    latest_df = get_latest_readings(create_readings_df(spark, records))
    assert "Sort" not in plan_of(latest_df)
    actual = collect_tuples(latest_df, "engine_id", "cycle", "series_rows", "s2", "s3")
    assert actual == [(1, 2, 2, None, 2.0), (2, None, 1, 3.0, None)]


def test_staging_upsert_shuffles_existing_readings_once(spark, fleet, staged, tmp_path):
    for table_name, df in ((RAW.name, fleet), (STAGED_ROWS, staged)):
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))

    def run_upsert():
        assert load_staging_upsert(spark, str(tmp_path)).filter("s2 = 1").count() == 40

    assert 1200 <= _count_shuffled_rows(spark, run_upsert) < 2 * 1200
