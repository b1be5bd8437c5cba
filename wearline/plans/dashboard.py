"""Refresh job for the five KPI tables used by the dashboard."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.degradation import sensor_trends, trends_in
from wearline.operators.evaluation import predicted_against_true
from wearline.operators.runs import mae_history, run_health, transform_runtimes
from wearline.plans.marts import is_up_to_date
from wearline.plans.tables import stored_offsets
from wearline.schema import FEATURES, OFFSETS, PREDICTIONS, RAW, RUN_LOG
from wearline.session import run_concurrently
from wearline.sources.warehouse import Warehouse


class Panel(NamedTuple):
    """A dashboard panel's output table, transformation, input tables and headline metric column."""

    name: str
    compute: Callable[..., DataFrame]
    inputs: list[str]
    headline: str


PANELS = (
    Panel("kpi_run_health", run_health, [RUN_LOG.name], "validation_pass_rate"),
    Panel(
        "kpi_prediction_vs_truth",
        predicted_against_true,
        [PREDICTIONS.name, RAW.name, OFFSETS],
        "abs_error",
    ),
    Panel("kpi_mae_history", mae_history, [RUN_LOG.name], "model_mae"),
    Panel("kpi_degradation_trend", sensor_trends, [RAW.name], "rmean_s11_20"),
    Panel(
        "kpi_transform_runtime",
        transform_runtimes,
        [RUN_LOG.name],
        "transform_runtime_s",
    ),
)


def _refresh_panel(warehouse: Warehouse, panel: Panel) -> DataFrame:
    if panel.compute is sensor_trends and is_up_to_date(warehouse, FEATURES.name):
        panel = panel._replace(compute=trends_in, inputs=[FEATURES.name])
    input_dfs = (
        stored_offsets(warehouse) if table == OFFSETS else warehouse.read(table)
        for table in panel.inputs
    )
    written_df = warehouse.overwrite(panel.name, panel.compute(*input_dfs))
    return written_df.agg(
        F.lit(panel.name).alias("panel"),
        F.count("*").alias("row_count"),
        F.avg(panel.headline).alias("headline"),
    )


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite each panel's table and return its row count and mean headline metric."""
    jobs = (partial(_refresh_panel, warehouse, panel) for panel in PANELS)
    return reduce(DataFrame.unionByName, run_concurrently(warehouse.spark, *jobs))
