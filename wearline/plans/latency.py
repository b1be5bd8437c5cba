"""Latency benchmarks for history lookups, with and without clustering, and for model scoring."""

import time
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.models.store import ModelStore
from wearline.operators.labels import compute_max_cycles
from wearline.operators.reshape import create_small_dataframe
from wearline.operators.selection import get_engine_history, filter_by_split
from wearline.schema import FEATURES, SERIES_KEY, TEST, GBT_VERSION
from wearline.sources.layout import ClusteredTable
from wearline.sources.warehouse import Warehouse


def _measure_runtime_ms(df: DataFrame) -> float:
    """Time planning and execution with a no-op write; a count would let Spark prune columns."""
    start_time = time.perf_counter()
    df.write.format("noop").mode("append").save()
    return (time.perf_counter() - start_time) * 1000


def measure_lookup_latency(
    readings: DataFrame, path: str, lookups: int = 5, cycles: int = 150
) -> DataFrame:
    """Time the same history lookups on the original table and a clustered copy written to ``path``.

    Each lookup fetches the last ``cycles`` of one series. The longest series is always included and
    the rest are sampled by hash. Returns one row per layout, or no rows for an empty table.
    """
    clustered_table = ClusteredTable.write(readings, path, "dataset_split")
    max_cycles_df = compute_max_cycles(readings)
    longest_series = max_cycles_df.orderBy(F.desc("max_cycle"), *SERIES_KEY).take(1)
    sampled_series = max_cycles_df.orderBy(F.xxhash64(*SERIES_KEY)).take(lookups)
    targets = list(dict.fromkeys([*longest_series, *sampled_series]))[:lookups]
    slices = {split: clustered_table.read_slice(split) for _, split, _ in targets}
    layouts = {"load_order": dict.fromkeys(slices, readings), "clustered": slices}

    row_counts = dict.fromkeys(layouts, 0)
    timings = {layout: [] for layout in layouts}
    for engine_id, split, max_cycle in targets:
        for layout, dfs_by_split in layouts.items():
            history_df = get_engine_history(
                dfs_by_split[split], engine_id, split, max_cycle - cycles + 1, max_cycle
            )
            row_counts[layout] += history_df.count()
            # Take the faster of two runs, since the first is a warm-up.
            timings[layout].append(
                min(_measure_runtime_ms(history_df) for _ in range(2))
            )

    return create_small_dataframe(
        readings.sparkSession,
        [
            (name, len(ms), row_counts[name], median(ms), max(ms))
            for name, ms in timings.items()
            if ms
        ],
        "layout string, lookups int, rows_fetched bigint, median_ms double, max_ms double",
    )


def measure_scoring_latency(
    warehouse: Warehouse,
    version: str = GBT_VERSION,
    split: str = TEST,
    repeats: int = 3,
) -> DataFrame:
    """Measure the median time a saved model takes to score one split of the feature table."""
    features = filter_by_split(warehouse.read(FEATURES.name), split)
    scored_df = ModelStore(warehouse).load(version).predict(features).select("pred_rul")
    # Counting predictions rather than rows forces scoring, so this pass doubles as the warm-up.
    (row_count,) = scored_df.agg(F.count_if(~F.isnan("pred_rul"))).first()
    median_ms = median(_measure_runtime_ms(scored_df) for _ in range(repeats))
    ms_per_1000_rows = 1000 * median_ms / row_count if row_count else None
    return create_small_dataframe(
        warehouse.spark,
        [(version, split, row_count, repeats, median_ms, ms_per_1000_rows)],
        "model_version string, dataset_split string, scored_rows bigint, repeats int, "
        "median_ms double, ms_per_1000_rows double",
    )
