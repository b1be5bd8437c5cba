"""End-to-end CLI tests, from zip archives and an empty warehouse through to the dashboard."""

import pytest

from tests.support import telemetry_line, collect_tuples, zipped
from wearline.cli import main
from wearline.schema import LIMITS, OFFSETS, PREDICTIONS, RAW, RUN_LOG
from wearline.sources.dataset import STAGED_ROWS


def _history(engine_id, lifetime, observed_cycles):
    wear = (
        max(0, 125 - (lifetime - cycle)) / 10 for cycle in range(1, observed_cycles + 1)
    )
    return [
        telemetry_line(engine_id, cycle, s2=600 + w)
        for cycle, w in enumerate(wear, start=1)
    ]


@pytest.fixture
def deliveries(tmp_path):
    train = [
        line for e in range(1, 5) for line in _history(e, 100 + 40 * e, 100 + 40 * e)
    ]
    test = [*_history(1, 130, 100), *_history(2, 250, 200)]
    inner_zip = zipped(
        ("train_a.txt", "\n".join(train)),
        ("test_a.txt", "\n".join(test)),
        ("RUL_a.txt", "30\n50\n"),
        ("train_other.txt", telemetry_line(1, 999)),
    )
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    (input_dir / "outer.zip").write_bytes(zipped(("inner.zip", inner_zip)))
    return str(input_dir)


def test_daily_run_passes_validation_on_clean_data(warehouse, deliveries, capsys):
    root = warehouse.root.path
    options = [
        "--dataset",
        "a",
        "--train-rows",
        "800",
        "800",
        "--trees",
        "2",
        "--retries",
        "0",
    ]
    for _ in range(2):
        assert main(["daily", root, deliveries, "monday", *options]) == 0

    (run,) = warehouse.read(RUN_LOG.name).collect()
    assert (run.status, run.rows_ingested, run.rows_failed_validation) == (
        "success",
        1100,
        0,
    )
    assert run.model_mae > 0
    assert run.transform_runtime_s > 0 and '"validation_passed":true' in run.notes

    assert main(["score", root, "--version", "baseline_mean"]) == 0
    version_counts_df = (
        warehouse.read(PREDICTIONS.name).groupBy("model_version").count()
    )
    assert collect_tuples(version_counts_df) == [
        ("baseline_mean", 300),
        ("xgb_v1", 300),
    ]
    assert main(["dashboard", root]) == 0
    capsys.readouterr()
    assert main(["sql", root, "SELECT last_status FROM kpi_run_health"]) == 0
    assert "success" in capsys.readouterr().out


def test_tasks_run_standalone_and_failed_validation_sets_exit_code(
    warehouse, deliveries, awkward_dir, capsys
):
    root = warehouse.root.path
    assert main(["extract", root, deliveries]) == 0
    assert main(["load", root, capsys.readouterr().out.strip()]) == 0
    assert "1101 rows ingested" in capsys.readouterr().out
    assert main(["validate", root, "--train-rows", "1", "9999"]) == 0
    assert main(["import", root, LIMITS, f"{awkward_dir}/{LIMITS}.parquet"]) == 0
    assert main(["validate", root, "--train-rows", "1", "9999"]) == 1
    assert main(["validate", root, "--report-only"]) == 0
    assert main(["compact", root, LIMITS]) == 0
    assert main(["offsets", root, deliveries, "--dataset", "a"]) == 0
    assert collect_tuples(warehouse.read(OFFSETS)) == [(1, 30), (2, 50)]


def test_import_rejects_null_duplicate_or_overlong_keys(warehouse, awkward_dir, caplog):
    staged_path = f"{awkward_dir}/{STAGED_ROWS}.parquet"
    assert main(["import", warehouse.root.path, RAW.name, staged_path]) == 1
    assert "repeat a key" in caplog.text and warehouse.read(RAW.name).isEmpty()


def test_missing_warehouse_is_reported_and_not_created(spark, tmp_path, caplog):
    assert main(["dashboard", str(tmp_path / "typo")]) == 1
    assert "no warehouse" in caplog.text and not (tmp_path / "typo").exists()
