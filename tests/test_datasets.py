"""Tests for archives containing multiple fleet datasets. Corruption and malformed lines are synthetic."""

import math
import re
import zipfile
from collections import Counter, defaultdict
from statistics import fmean, pstdev
from typing import NamedTuple

import pytest

from tests.brute_force import iter_archive_members, parsed_line
from tests.support import (
    make_timestamp,
    run_sql,
    telemetry_line,
    collect_tuples,
    write_tables,
    zipped,
)
from wearline.queries import ingest
from wearline.schema import CHANNELS, READING_KEY, OFFSETS
from wearline.sources.dataset import DATASET_ARCHIVES


class ArchiveMember(NamedTuple):
    order: tuple
    kind: str
    dataset: str
    data: bytes | None

    @property
    def delivery(self):
        return self.order[1], self.dataset

    @property
    def rows(self):
        lines = (self.data or b"").split(b"\n") if self.kind != "RUL" else []
        return list(filter(None, map(parsed_line, lines)))


def _make_telemetry_text(*engine_ids, **channels):
    return "\n".join(telemetry_line(e, 1, **{"s2": e, **channels}) for e in engine_ids)


@pytest.fixture(
    scope="module", params=["odd zips", pytest.param("sample", marks=pytest.mark.slow)]
)
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    siblings = [
        ("a/test_fleetA.txt", _make_telemetry_text(7, 3, 5, 3)),
        ("a/RUL_fleetA.txt", " 0042\r\n\nn/a\n9"),
    ]
    other_fleet = "\n".join(
        [
            _make_telemetry_text(1, 2, op1=-9.6),
            _make_telemetry_text(3, op1=20),
            _make_telemetry_text(4, op2="NaN"),
        ]
    )
    corrupt_members = [
        ("test_fleetA.txt", _make_telemetry_text(8)),
        ("RUL_fleetA.txt", "5555"),
        ("train_.txt", ""),
    ]
    contents = [
        zipped(
            ("in.zip", zipped(*siblings)),
            ("b/RUL_fleetA.txt", "1\n1\n1"),
            ("notes.md", ""),
        ),
        zipped(
            ("test_fleetA.txt", _make_telemetry_text(7)),
            ("RUL_fleetA.txt", "8"),
            ("test_B.txt", _make_telemetry_text(7)),
        ),
        zipped(
            ("test_fleetA.txt", _make_telemetry_text(1, 2)),
            ("RUL_fleetA.txt", "1"),
            ("RUL_FLEETA.txt", "1"),
        ),
        zipped(
            ("train_B.txt", other_fleet),
            ("test_B.txt", _make_telemetry_text(9, op1=-10.5, s3="NaN")),
        ),
        zipped(*corrupt_members, compression=zipfile.ZIP_STORED).replace(
            b"5555", b"5556"
        ),
        None,
    ]
    archives = [
        {
            "archive_id": archive_id,
            "received_at": make_timestamp(),
            "zip_bytes": content,
        }
        for archive_id, content in enumerate(contents)
    ]
    offsets = [{"engine_id": 3, "rul_offset": 1}, {"engine_id": 5, "rul_offset": None}]
    output_dir = tmp_path_factory.mktemp("datasets")
    return write_tables(output_dir, {DATASET_ARCHIVES: archives, OFFSETS: offsets})


@pytest.fixture(scope="module")
def members(data_dir):
    return sorted(
        ArchiveMember(
            (archive["received_at"], archive["archive_id"], path),
            *name_match.groups(),
            data,
        )
        for archive, path, basename, _, data in iter_archive_members(
            data_dir, DATASET_ARCHIVES
        )
        if (name_match := re.fullmatch(r"(train|test|RUL)_(.*)\.txt", basename or ""))
    )


def valid_offsets(members):
    members_by_order = {member.order: member for member in members}
    for member in (member for member in members if member.kind == "RUL"):
        prefix = member.order[2].removesuffix(f"RUL_{member.dataset}.txt")
        test_member = members_by_order.get(
            (*member.order[:2], f"{prefix}test_{member.dataset}.txt")
        )
        engine_ids = sorted({row[0] for row in test_member.rows}) if test_member else []
        lines = list(
            filter(None, (x.strip(b" \t\r") for x in (member.data or b"").split(b"\n")))
        )
        for engine_id, line in (
            zip(engine_ids, lines) if len(lines) == len(engine_ids) else []
        ):
            if re.fullmatch(rb"\d{1,9}", line):
                yield member, engine_id, int(line)


def test_merged_offsets_match_reference(spark, data_dir, members):
    existing = run_sql(f"FROM {OFFSETS}", data_dir).to_pylist()
    expected = {row["engine_id"]: (*row.values(), None, None) for row in existing}
    for member, engine_id, offset in valid_offsets(members):
        if member.dataset == "fleetA":
            expected[engine_id] = (engine_id, offset, *member.order[1:])
    assert len(expected) > len(existing)
    assert collect_tuples(ingest.load_rul_offset_archives(spark, data_dir)) == sorted(
        expected.values()
    )


def test_delivery_audit_matches_reference(spark, data_dir, members):
    keys_by_delivery = defaultdict(set)
    engines_with_offset = defaultdict(set)
    expected = []
    for member in members:
        keys_by_delivery[member.delivery] |= {
            (*row[:2], member.kind) for row in member.rows
        }
    for member, engine_id, _ in valid_offsets(members):
        engines_with_offset[member.delivery].add(engine_id)
    key_counts = Counter(
        (archive_id, key)
        for (archive_id, _), keys in keys_by_delivery.items()
        for key in keys
    )
    for delivery, keys in sorted(keys_by_delivery.items()):
        corrupt_flags = [
            member.data is None for member in members if member.delivery == delivery
        ]
        split_counts = Counter(key[2] for key in keys)
        test_engines = {k[0] for k in keys if k[2] == "test"}
        n_shared = sum(key_counts[delivery[0], k] > 1 for k in keys)
        missing = test_engines - engines_with_offset[delivery]
        counts = (
            split_counts["train"],
            split_counts["test"],
            n_shared,
            len(test_engines),
            len(missing),
        )
        is_complete = not (any(corrupt_flags) or missing)
        expected.append(
            (*delivery, len(corrupt_flags), sum(corrupt_flags), *counts, is_complete)
        )
    assert collect_tuples(ingest.dataset_delivery_audit(spark, data_dir)) == expected


def test_regime_z_scores_match_reference(spark, data_dir, members):
    readings = {
        (member.dataset, *row[:2], member.kind): dict(zip(CHANNELS, row[2:]))
        for member in members
        for row in member.rows
    }
    conditions = defaultdict(set)
    train_values = defaultdict(list)
    sensors = ["s2", "s3", "s21"]
    for (dataset, *_, split), row in readings.items():
        scales = {"op1": 1, "op2": 10, "op3": 1}
        if None not in map(row.get, scales):
            row["condition"] = tuple(
                math.floor(row[op] * scale + 0.5) for op, scale in scales.items()
            )
            conditions[dataset].add(row["condition"])
            for sensor in (
                s for s in sensors if split == "train" and row[s] is not None
            ):
                train_values[dataset, row["condition"], sensor].append(row[sensor])
    stats = {
        group: (fmean(values), pstdev(values)) for group, values in train_values.items()
    }

    def expected_values(dataset, row):
        condition = row.get("condition")
        yield condition and sorted(conditions[dataset]).index(condition) + 1
        for sensor in sensors:
            mean, stddev = stats.get((dataset, condition, sensor), (None, None))
            yield (
                None
                if row[sensor] is None
                else stddev and (row[sensor] - mean) / stddev
            )

    scaled_df = ingest.operating_regime_scaling(spark, data_dir)
    actual = collect_tuples(
        scaled_df,
        "dataset",
        *READING_KEY,
        "regime",
        *(f"z_{sensor}" for sensor in sensors),
    )
    assert [row[:4] for row in actual] == sorted(readings)
    for row in actual:
        assert row[4:] == pytest.approx(
            tuple(expected_values(row[0], readings[row[:4]])), abs=1e-7
        )
