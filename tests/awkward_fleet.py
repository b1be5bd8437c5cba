"""A small fleet dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the corrupted lines, zip archives and JSON.
"""

import itertools
import random

from tests.support import INF, NAN, make_timestamp, reading, telemetry_line, zipped
from wearline.schema import (
    CHANNELS,
    INFORMATIVE_SENSORS,
    LIMITS,
    OFFSETS,
    PREDICTIONS,
    RAW,
    RUN_LOG,
)
from wearline.sources.dataset import (
    ARCHIVES,
    OFFSET_FILES,
    STAGED_ROWS,
    TASK_ATTEMPTS,
    TELEMETRY_LINES,
)

# A dense range, single-cycle gaps, a long gap, a sparse range, and a final dense range.
_RIG_CYCLES_WITH_GAPS = [
    *range(1, 60),
    61,
    62,
    *range(64, 131),
    *range(200, 400, 9),
    *range(400, 470),
]

_CYCLES_BY_SERIES = {
    (1, "train"): _RIG_CYCLES_WITH_GAPS,
    (2, "train"): range(1, 151),
    (3, "train"): [7],
    (-4, "train"): range(-20, 25),
    (5, "train"): [*range(1, 40), 10**12],
    (6, "train"): range(1, 21),
    (1, "test"): [*range(1, 30), *range(45, 151)],
    (2, "test"): range(1, 41),
    (3, "test"): range(0, 25),
    (4, "test"): range(1, 8),
    (5, "test"): [3],
    (1, "test "): range(1, 4),
    (2, "TRAIN"): range(1, 4),
    (2, ""): [1, 5],
}


def _generate_channels(rng: random.Random, wear: float) -> dict:
    values = dict.fromkeys(CHANNELS, 0.1)
    for index, sensor in enumerate(INFORMATIVE_SENSORS):
        values[sensor] = round(
            600 + 100 * index + (-1) ** index * 3 * wear + rng.gauss(0, 0.3), 2
        )
    return values


def _generate_readings(rng: random.Random) -> dict[tuple, dict]:
    rows = {}
    for (engine, split), cycles in _CYCLES_BY_SERIES.items():
        for index, cycle in enumerate(cycles):
            rows[engine, split, cycle] = reading(
                engine,
                cycle,
                split,
                ingested_at=make_timestamp(
                    hours=2 * index + rng.choice([0, 0, 0, 0, 2, 90.25])
                ),
                source_file=rng.choice([None, "train_a.txt", "train_b.txt"]),
                **_generate_channels(rng, (index / len(cycles)) ** 2),
            )

    def overwrite(engine, split, cycles, **values):
        for cycle in set(cycles).intersection(_CYCLES_BY_SERIES[engine, split]):
            rows[engine, split, cycle].update(values)

    overwrite(1, "train", range(3, 13), s2=600.1)
    overwrite(1, "train", range(20, 29), s2=600.1)
    overwrite(1, "train", range(120, 330), s3=700.7)
    overwrite(1, "train", range(70, 100), s4=800.0)
    overwrite(1, "train", [79], s4=None)
    overwrite(1, "train", range(400, 430), s7=900.0)
    overwrite(1, "train", [416], s7=NAN)
    overwrite(1, "train", range(1, 18), s11=None)
    overwrite(1, "train", range(430, 460), s11=NAN)
    overwrite(2, "train", [10], s2=INF, s4=-INF, s1=NAN, s5=NAN)
    overwrite(2, "train", [11], s2=645.0, s3=690.0, s4=-9999.0)
    overwrite(2, "train", [12], s2=645.01, s3=689.99)
    overwrite(2, "train", [150], s2=None, op1=NAN)
    overwrite(5, "train", _CYCLES_BY_SERIES[5, "train"], s4=None, s11=1200.1)
    overwrite(2, "test", range(5, 30), **dict.fromkeys(CHANNELS))
    overwrite(4, "test", range(1, 8), s9=None)
    return rows


def _generate_staged_rows(
    rng: random.Random, existing_readings: dict[tuple, dict]
) -> list[dict]:
    def make_reading(engine, cycle, split="train", **columns):
        return reading(engine, cycle, split, **(_generate_channels(rng, 0.5) | columns))

    rows = [
        *(make_reading(7, cycle) for cycle in range(1, 30)),
        *(make_reading(2, cycle, "test") for cycle in range(41, 46)),
        *(
            make_reading(1, cycle)
            for cycle in (0, 60, 131, 150, 150, 199, 200, 290, 469, 600)
        ),
        *(make_reading(1, 100) for _ in range(12)),
        make_reading(
            2, 50, s2=None, s3=NAN, s4=INF, s7=-9999.0, source_file=' "a,b"\r\n\\%0A\0 '
        ),
        existing_readings[2, "train", 10],
        existing_readings[2, "train", 150],
        existing_readings[2, "train", 150],
        existing_readings[1, "train", 79] | {"s4": NAN},
        existing_readings[1, "train", 416],
        existing_readings[1, "train", 416] | {"s7": None},
        make_reading(None, 1),
        make_reading(1, None, None, source_file="x" * 51),
        make_reading(8, 1, "", source_file=""),
        make_reading(8, 1, "test ", source_file="%null"),
        make_reading(8, 1, "\U0001f6e9" * 10, source_file="é" * 50),
        make_reading(8, 1, "calibration"),
        make_reading(7, 1, source_file="y" * 400),
    ]
    staged_rows = [
        row
        | {
            "row_id": row_id,
            "staged_at": make_timestamp(hours=rng.choice([0, 0.5, 1, 23.9, 24, 72])),
        }
        for row_id, row in enumerate(rows)
    ]
    return staged_rows + staged_rows[::4] + staged_rows[-3:]


def edge_case_lines() -> list[str]:
    """Return five valid telemetry lines followed by blank and malformed lines."""
    invalid_numbers = [
        "ERR",
        "1,5",
        ".5",
        "5.",
        "1e999",
        "9" * 400,
        "nan",
        "Infinity",
        "1d",
        "1\f",
    ]
    return [
        telemetry_line(
            1, 1, s2="NaN", s3="-1.5e+3", s4="+7", s7="1e-999", s8="2.5E300"
        ),
        telemetry_line("009", "0002").replace(" ", "\t") + "\r",
        "  " + telemetry_line(9, 3).replace(" ", "   "),
        telemetry_line(9, 3, s2="611"),
        telemetry_line("9" * 18, 0),
        "",
        " \t\r",
        "engine_id cycle " + " ".join(CHANNELS),
        telemetry_line(9, 4)[:40],
        telemetry_line(9, 5) + telemetry_line(9, 6),
        telemetry_line(9, 7).replace(" ", "\N{NO-BREAK SPACE}", 1),
        telemetry_line(-9, 8),
        telemetry_line(9, "1" * 19),
        telemetry_line("٩", 9),
        telemetry_line(9, "10.0", s1="ERR"),
        *(telemetry_line(9, 11, s21=value) for value in invalid_numbers),
        "7 " * 30_000,
    ]


def _generate_landed_lines() -> list[dict]:
    revised_lines = [telemetry_line(9, 2, s2="622"), telemetry_line(2, 5)]
    files = [
        ("train_a.txt", 1, [*edge_case_lines(), None]),
        ("train_.txt", 1, revised_lines),
        ("train_early.txt", 0, [telemetry_line(9, 3, s2="633")]),
        ("test_a.txt", 2, revised_lines),
        ("TRAIN_A.TXT", 3, [*revised_lines, "", "junk"]),
        ("train_a.txt.tmp", 3, revised_lines),
        (f"train_{'long' * 20}.txt", 3, [telemetry_line(9, 2, s2="644")]),
    ]
    rows = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "source_file": name,
            "received_at": make_timestamp(hours=hour),
            "line_text": line,
        }
        for file_id, (name, hour, lines) in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]
    return rows + rows[::3]


def _generate_archives() -> list[dict]:
    history = "\n".join(
        telemetry_line(20, cycle, s2=600 + cycle) for cycle in range(1, 31)
    )
    contents = [
        zipped(
            (
                "inner.zip",
                zipped(("data/train_new.txt", history), ("test_new.txt", history)),
            )
        ),
        zipped(("train_fix.txt", "\n".join([telemetry_line(20, 30, s2=555), "junk"]))),
        zipped(
            ("train_fix.txt", telemetry_line(2, 150) + "\n" + telemetry_line(2, 151))
        ),
        b"not a zip",
        None,
    ]
    return [
        {
            "archive_id": i,
            "archive_name": "a.zip",
            "received_at": make_timestamp(),
            "zip_bytes": content,
        }
        for i, content in enumerate(contents)
    ]


def _generate_offset_files() -> list[dict]:
    files = [
        (1, 0, "11\n\n 12\t\r\nn/a\n-4\n37.5\n1234567890\n007\n"),
        (2, 0, "22\n2 3"),
        (1, -5, "31\n32\n33\n٣\n"),
        (1, 9, None),
        (1, 9, ""),
    ]
    return [
        {
            "file_id": file_id,
            "source_file": "RUL_a.txt",
            "first_engine_id": first_engine_id,
            "received_at": make_timestamp(hours=hour),
            "file_text": text,
        }
        for file_id, (first_engine_id, hour, text) in enumerate(files)
    ]


def _generate_predictions(rng: random.Random) -> list[dict]:
    predictions = [
        (
            engine,
            cycle,
            "test",
            version,
            rng.choice([NAN, -3.0, 30.0, *[rng.uniform(0, 90)] * 9]),
        )
        for version in ("baseline_mean", "xgb_v1", "xgb_v1")
        for engine, cycle in itertools.product((1, 2, 3, 4, 99), (*range(1, 50), 150))
    ]
    predictions += [(4, cycle, "test", "XGB_v1", 140.0) for cycle in range(1, 8)]
    predictions += [(1, 1, "train", "trial/50%", 1.0), (1, 1, "test ", "xgb_v1", 1.0)]
    predictions += [(1, 2, "test", "", INF), (2, 40, "test", "exact", 124.0)]
    ids = rng.sample(range(2**40, 2**40 + 10_000), len(predictions))
    return [
        {
            "id": prediction_id,
            "engine_id": engine,
            "cycle": cycle,
            "dataset_split": split,
            "model_version": version,
            "pred_rul": pred_rul,
            "prediction_ts": make_timestamp(
                hours=rng.choice([0, 23.5, 48, 200]), microseconds=123_456
            ),
        }
        for prediction_id, (engine, cycle, split, version, pred_rul) in zip(
            ids, predictions
        )
    ]


def _generate_run_log() -> list[dict]:
    notes = [
        '{"mae_improvement_pct": 25.5, "validation_passed": true}',
        '{"mae_improvement_pct": 7, "validation_passed": false}',
        ' {"validation_passed": true, "mae_improvement_pct": -1.5e1} ',
        '{"mae_improvement_pct": null, "validation_passed": null}',
        '{"mae_improvement_pct": "25", "validation_passed": "true"}',
        '{"mae_improvement_pct": true, "validation_passed": 1}',
        '{"inner": {"mae_improvement_pct": 1, "validation_passed": true}}',
        '[{"mae_improvement_pct": 1, "validation_passed": true}]',
        '{"mae_improvement_pct": 1, "validation_passed": true',
        '{"mae_improvement_pct": 1, "validation_passed": true} and more',
        "{'mae_improvement_pct': 1, 'validation_passed': true}",
        'Task failed: "validation_passed": true',
        "",
        None,
    ]
    metric_values = [15.0, 0.0, 30.0, 29.99] * 4 + [NAN, INF, None]
    end_times = [
        make_timestamp(hours=5, microseconds=1),
        None,
        make_timestamp(hours=-1),
    ]
    return [
        {
            "run_id": 100 - 3 * index,
            "dag_run_id": "repeated",
            "start_ts": None if index == 3 else make_timestamp(),
            "end_ts": end_times[index % len(end_times)],
            "rows_ingested": index or None,
            "transform_runtime_s": metric_value,
            "model_mae": metric_value,
            "status": "partial" if index else None,
            "notes": notes[index % len(notes)],
            "created_at": make_timestamp(),
        }
        for index, metric_value in enumerate(metric_values)
    ]


def _generate_attempts() -> list[dict]:
    training_result = (
        '{"metrics": [3, {"model": "XGB_v1", "mae": 1}, {"model": "xgb_v1", "mae": 9.5}, '
        '{"model": "xgb_v1", "mae": 2}], "mae_improvement_pct": 25}'
    )
    attempts = [
        ("whole", "load_raw", "up_for_retry", 1, '{"rows_ingested": 1}'),
        ("whole", "load_raw", "success", 2, '{"rows_ingested": 2}'),
        ("whole", "load_raw", "success", 3, '{"rows_ingested": 5000000000}'),
        ("whole", "validate", "success", 4, '{"success": false, "failed": 3}'),
        ("whole", "validate", "failed", 5, '{"success": true, "failed": 0}'),
        ("whole", "transform", "success", 1.005, None),
        ("whole", "train_model", "success", 6, training_result),
        ("whole", "score_latest", "success", 7, None),
        ("bare", "score_latest", "success", None, None),
        ("mistyped", "load_raw", "success", 8, '{"rows_ingested": "9"}'),
        ("mistyped", "validate", "success", 9, '{"success": 1, "failed": 2.5}'),
        ("mistyped", "transform", "success", -2.675, None),
        (
            "mistyped",
            "train_model",
            "success",
            1,
            '{"metrics": {"model": "xgb_v1", "mae": 1}}',
        ),
        ("mistyped", "score_latest", "success", 1, ""),
        ("cut", "load_raw", "success", 2, '{"rows_ingested": 9'),
        ("cut", "transform", "success", None, None),
        ("cut", "train_model", "success", 1, training_result.replace("9.5", "null")),
        ("cut", "score_latest", "success", 1, None),
        ("unfinished", "score_latest", "running", None, None),
        (None, "score_latest", "success", 3, None),
        (None, "extract", "failed", None, None),
    ]
    rows = [
        {
            "attempt_id": index,
            "dag_run_id": dag_run_id,
            "run_start_ts": make_timestamp(minutes=index),
            "task_id": task_id,
            "task_key": dag_run_id and f"daily__{task_id}",
            "try_number": 1 + index % 3,
            "task_state": state,
            "started_at": make_timestamp(hours=1),
            "ended_at": (
                None
                if duration_s is None
                else make_timestamp(hours=1, seconds=duration_s)
            ),
            "result_json": result,
        }
        for index, (dag_run_id, task_id, state, duration_s, result) in enumerate(
            attempts
        )
    ]
    return rows + rows[::2]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    readings = _generate_readings(rng)
    offsets = {1: 10, 2: 124, 3: None, 5: 300, 20: 5, 77: 1}
    limits = [
        ("s2", 540, 645),
        ("s3", 690, None),
        ("s4", None, 802),
        ("s1", None, None),
    ]
    limits += [("S2", 0, 1), ("op1", 5, 6)]
    return {
        RAW.name: rng.sample(list(readings.values()), len(readings)),
        STAGED_ROWS: _generate_staged_rows(rng, readings),
        TELEMETRY_LINES: _generate_landed_lines(),
        ARCHIVES: _generate_archives(),
        OFFSETS: [
            {"engine_id": engine, "rul_offset": offset}
            for engine, offset in offsets.items()
        ],
        OFFSET_FILES: _generate_offset_files(),
        PREDICTIONS.name: _generate_predictions(rng),
        RUN_LOG.name: _generate_run_log(),
        TASK_ATTEMPTS: _generate_attempts(),
        LIMITS: [
            dict(zip(("sensor", "min_value", "max_value"), limit)) for limit in limits
        ],
    }
