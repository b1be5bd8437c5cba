"""Tests for streaming jobs under crashes and out-of-order data."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import NAN, make_timestamp, create_table_df, collect_tuples
from wearline.schema import (
    PREDICTIONS,
    STAGED_FEED,
    GBT_VERSION,
)
from wearline.sources.dataset import STAGED_ROWS
from wearline.sources.warehouse import Warehouse
from wearline.streaming.predictions import (
    ALERTS,
    raise_low_life_alerts,
)
from wearline.streaming.quality import HOURLY_QUALITY, monitor_quality


class CrashesAfterWrite(Warehouse):
    """Warehouse that commits a write to ``table``, then fails before the stream checkpoints it."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.root.path)
        self.table = table

    def _publish(self, table, changed):
        super()._publish(table, changed)
        if table == self.table:
            raise OSError("crashed on purpose")


def _with_crash_and_restart(job, table):
    """Wrap ``job`` so that its second run crashes after writing to ``table`` and is restarted."""
    runs = []

    def run(warehouse, stream_df):
        runs.append(stream_df)
        if len(runs) == 2:
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                job(CrashesAfterWrite(warehouse, table), stream_df)
        job(warehouse, stream_df)

    return run


def test_quality_monitor_deduplicates_rows_across_batches(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    for row_ids in ([0, 1], [5000], [0, 2, 2]):
        rows = [
            {"row_id": row_id, "staged_at": make_timestamp(minutes=row_id)}
            for row_id in row_ids
        ]
        create_table_df(spark, STAGED_ROWS, rows).write.parquet(
            landing_dir, mode="append"
        )
        monitor_quality(
            warehouse, spark.readStream.schema(STAGED_FEED.schema).parquet(landing_dir)
        )
    assert collect_tuples(warehouse.read(HOURLY_QUALITY), "row_count") == [(1,), (3,)]


def test_alert_is_updated_and_retracted_when_predictions_change(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def run_alert_batch(hour, rul_by_cycle):
        base_row = {
            "engine_id": 1,
            "dataset_split": "test",
            "model_version": GBT_VERSION,
        }
        base_row["prediction_ts"] = make_timestamp(hours=hour)
        rows = [
            base_row | {"id": cycle, "cycle": cycle, "pred_rul": rul}
            for cycle, rul in rul_by_cycle.items()
        ]
        create_table_df(spark, PREDICTIONS.name, rows).write.parquet(
            landing_dir, mode="append"
        )
        stream_df = spark.readStream.schema(PREDICTIONS.schema).parquet(landing_dir)
        raise_low_life_alerts(warehouse, stream_df)
        return collect_tuples(warehouse.read(ALERTS))

    assert run_alert_batch(1, {10: 30.0, 30: 20.0, 40: 10.0, 50: 5.0}) == [
        (1, 40, 10.0)
    ]
    assert run_alert_batch(0, {20: 90.0, 50: 90.0}) == [(1, 50, 5.0)]
    assert run_alert_batch(2, {40: NAN}) == []
