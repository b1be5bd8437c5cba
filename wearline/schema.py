"""Column names, feature names and table definitions.

A *reading* is one engine's channel values at one operating cycle. A *series* is the readings of one
``(engine_id, dataset_split)`` in cycle order. *RUL* is remaining useful life, in cycles.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES_KEY = ["engine_id", "dataset_split"]
READING_KEY = ["engine_id", "cycle", "dataset_split"]
PREDICTION_KEY = [*READING_KEY, "model_version"]

TRAIN = "train"
TEST = "test"
SPLITS = [TRAIN, TEST]

OPERATING_SETTINGS = ["op1", "op2", "op3"]
SENSORS = [f"s{number}" for number in range(1, 22)]
CHANNELS = [*OPERATING_SETTINGS, *SENSORS]

# Sensors that drift with wear; the other seven are constant or nearly constant.
INFORMATIVE_SENSORS = "s2 s3 s4 s7 s8 s9 s11 s12 s13 s14 s15 s17 s20 s21".split()

# Sizes, in rows, of the feature table's trailing window frames.
FRAMES = (5, 20)
# Expanding window frame, from the start of the series to the current row.
EXPANDING_FRAME = "all"

# RUL labels are capped at this value because engines show no wear early in life.
RUL_CAP = 125

BASELINE_VERSION = "baseline_mean"
GBT_VERSION = "xgb_v1"

Frame = int | str


def mean_name(sensor: str, frame: Frame) -> str:
    return f"rmean_{sensor}_{frame}"


def deviation_name(sensor: str, frame: Frame) -> str:
    return f"rstd_{sensor}_{frame}"


def get_delta_name(sensor: str, lag: int = 1) -> str:
    return f"delta_{sensor}" if lag == 1 else f"delta_{sensor}_{lag}"


def get_feature_names(
    sensors: Sequence[str] = INFORMATIVE_SENSORS,
    frames: Sequence[Frame] = FRAMES,
    lag: int = 1,
) -> list[str]:
    """Return feature names in table order: sensors, rolling mean and stddev per frame, deltas."""
    rolling_names = [
        name_fn(sensor, frame)
        for frame in frames
        for name_fn in (mean_name, deviation_name)
        for sensor in sensors
    ]
    return [
        *sensors,
        *rolling_names,
        *(get_delta_name(sensor, lag) for sensor in sensors),
    ]


FEATURE_COLUMNS = get_feature_names()


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_KEY_FIELDS = _fields(LongType(), "engine_id", "cycle") + _fields(
    StringType(), "dataset_split"
)
_READING_FIELDS = _KEY_FIELDS + _fields(DoubleType(), *CHANNELS)


@dataclass(frozen=True)
class Table:
    """A warehouse table with its primary ``key`` and other constraints enforced on every write."""

    name: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str | None:
        """The auto-increment ID column, or ``None`` if the primary key is not a single column."""
        return self.key[0] if len(self.key) == 1 else None


RAW = Table(
    "raw_sensor_readings",
    StructType(
        _READING_FIELDS
        + _fields(TimestampType(), "ingested_at")
        + _fields(StringType(), "source_file")
    ),
    key=READING_KEY,
    partition_by=READING_KEY,
    required=READING_KEY,
    max_lengths={"dataset_split": 10, "source_file": 50},
)

FEATURES = Table(
    "features_engine_cycle",
    StructType(
        _KEY_FIELDS
        + _fields(DoubleType(), *FEATURE_COLUMNS)
        + _fields(TimestampType(), "created_at")
    ),
    key=READING_KEY,
    partition_by=READING_KEY,
    required=READING_KEY,
    max_lengths={"dataset_split": 10},
)

LABELS = Table(
    "labels_rul",
    StructType(
        _KEY_FIELDS
        + _fields(LongType(), "max_cycle")
        + _fields(IntegerType(), "true_rul", "failure_flag")
        + _fields(TimestampType(), "created_at")
    ),
    key=READING_KEY,
    partition_by=READING_KEY,
    required=[*READING_KEY, "max_cycle", "true_rul", "failure_flag", "created_at"],
    max_lengths={"dataset_split": 10},
)

PREDICTIONS = Table(
    "model_predictions",
    StructType(
        _fields(LongType(), "id")
        + _KEY_FIELDS
        + _fields(StringType(), "model_version")
        + _fields(DoubleType(), "pred_rul")
        + _fields(TimestampType(), "prediction_ts")
    ),
    key=["id"],
    partition_by=PREDICTION_KEY,
    required=["id", *PREDICTION_KEY, "pred_rul", "prediction_ts"],
    max_lengths={"dataset_split": 10, "model_version": 50},
)

RUN_LOG = Table(
    "run_log",
    StructType(
        _fields(LongType(), "run_id")
        + _fields(StringType(), "dag_run_id")
        + _fields(TimestampType(), "start_ts", "end_ts")
        + _fields(LongType(), "rows_ingested", "rows_failed_validation")
        + _fields(DoubleType(), "transform_runtime_s", "model_mae")
        + _fields(StringType(), "status", "notes")
        + _fields(TimestampType(), "created_at")
    ),
    key=["run_id"],
    required=["run_id"],
    max_lengths={"dag_run_id": 100, "status": 20},
)

TABLES = (RAW, FEATURES, LABELS, PREDICTIONS, RUN_LOG)
TABLES_BY_NAME = {table.name: table for table in TABLES}

STAGING_VIEW = "stg_sensor_readings"
OFFSETS = "rul_offsets"
LIMITS = "sensor_limits"


@dataclass(frozen=True)
class Feed:
    """A source format for readings.

    The ``identity`` columns uniquely identify a source row. When rows share a reading key,
    deduplication keeps the one that sorts highest by the ``precedence`` columns.
    """

    name: str
    schema: StructType
    identity: Sequence[str]
    precedence: Sequence[str]


STAGED_FEED = Feed(
    "staged",
    StructType(
        _fields(LongType(), "row_id")
        + _READING_FIELDS
        + _fields(StringType(), "source_file")
        + _fields(TimestampType(), "staged_at")
    ),
    identity=["row_id"],
    precedence=["staged_at", "row_id"],
)

ARCHIVE_FEED = Feed(
    "archived",
    StructType(
        _fields(LongType(), "archive_id")
        + _fields(StringType(), "member_path")
        + _fields(LongType(), "line_no")
        + _READING_FIELDS
        + _fields(StringType(), "source_file")
        + _fields(TimestampType(), "received_at")
    ),
    identity=["archive_id", "member_path", "line_no"],
    precedence=["received_at", "archive_id", "member_path", "line_no"],
)

LANDED_FEED = Feed(
    "landed",
    StructType(
        _fields(LongType(), "file_id", "line_no")
        + _READING_FIELDS
        + _fields(StringType(), "source_file")
        + _fields(TimestampType(), "received_at")
    ),
    identity=["file_id", "line_no"],
    precedence=["received_at", "file_id", "line_no"],
)
