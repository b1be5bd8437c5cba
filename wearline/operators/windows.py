"""Rolling and expanding window statistics of sensor values.

Frames are measured in rows, not cycles. Nulls count towards the frame size but are excluded from
the statistics, which use the population standard deviation. Both frame types are computed by
combining the moments of shorter segments, in the same way that Spark merges partial variances,
which avoids catastrophic cancellation.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.values import denoised_stddev_sql, stable_mean
from wearline.operators.blocks import (
    block_summary_window,
    running_block_window,
    preceding_blocks_window,
    with_cross_block_aggregates,
)
from wearline.schema import (
    EXPANDING_FRAME,
    Frame,
    get_delta_name,
    deviation_name,
    mean_name,
)

# Trailing frames are built from segments whose lengths are powers of this number.
_RADIX = 5

# A sequence of select lists. Each step may reference columns added by earlier steps.
_ProjectionSteps = list[list[str]]


class _Moments(NamedTuple):
    """SQL expressions for a segment's count, mean and sum of squared deviations from the mean.

    The expressions are never null: all three are zero for a segment with no values.
    """

    size: str
    mean: str
    squares: str

    @classmethod
    def of_value(cls, value: str) -> "_Moments":
        return cls(f"double({value} IS NOT NULL)", f"coalesce({value}, 0d)", "0d")

    @classmethod
    def columns(cls, sensor: str, segment: Frame) -> "_Moments":
        return cls(*(f"_{moment}_{sensor}_{segment}" for moment in cls._fields))


def _combine_moments(parts: Sequence[_Moments], into: _Moments) -> _ProjectionSteps:
    size = " + ".join(part.size for part in parts)
    total = " + ".join(f"{part.size} * {part.mean}" for part in parts)
    squares = " + ".join(
        f"{part.squares} + {part.size} * pow({part.mean} - {into.mean}, 2)"
        for part in parts
    )
    return [
        [f"{size} AS {into.size}", f"({total}) / greatest({size}, 1d) AS {into.mean}"],
        [f"{squares} AS {into.squares}"],
    ]


def _merge_sensor_steps(
    steps_per_sensor: Iterable[_ProjectionSteps],
) -> _ProjectionSteps:
    return [list(chain(*select_lists)) for select_lists in zip(*steps_per_sensor)]


def _apply_steps(df: DataFrame, steps: _ProjectionSteps) -> DataFrame:
    for expressions in steps:
        df = df.selectExpr("*", *expressions)
    return df


def _build_statistic_expressions(
    sensors: Sequence[str], frames: Sequence[Frame]
) -> Iterator[str]:
    """Yield SQL expressions for the mean and standard deviation from the combined moments."""
    for frame, sensor in product(frames, sensors):
        size, mean, squares = _Moments.columns(sensor, frame)
        stddev = denoised_stddev_sql(f"sqrt(try_divide({squares}, {size}))", mean)
        yield f"if({size} > 0, {mean}, NULL) AS {mean_name(sensor, frame)}"
        yield f"{stddev} AS {deviation_name(sensor, frame)}"


def _split_frame(frame: int) -> Iterator[tuple[int, int]]:
    """Split a frame into shorter segments, yielding each one's length and lag offset."""
    length, offset = 1, 0
    while length * _RADIX < frame:
        length *= _RADIX
    while offset < frame:
        while offset + length > frame:
            length //= _RADIX
        yield length, offset
        offset += length


def _build_trailing_moment_steps(
    sensor: str, frame: int, over_clause: str
) -> _ProjectionSteps:
    """Build the steps that fetch each segment's moments with ``lag`` and combine them."""
    lag_expressions, parts = [], []
    for length, offset in _split_frame(frame):
        current = (
            _Moments.of_value(sensor)
            if length == 1
            else _Moments.columns(sensor, length)
        )
        lagged = _Moments.columns(sensor, f"{frame}_back_{offset}")
        if offset == 0:
            parts.append(current)
        elif length == 1:
            lag_expressions.append(
                f"lag({sensor}, {offset}) {over_clause} AS {lagged.mean}"
            )
            parts.append(_Moments.of_value(lagged.mean))
        else:
            lag_expressions += [
                f"lag({source}, {offset}, 0d) {over_clause} AS {target}"
                for source, target in zip(current, lagged)
            ]
            parts.append(lagged)
    return [
        lag_expressions,
        *_combine_moments(parts, into=_Moments.columns(sensor, frame)),
    ]


def with_trailing_features(
    df: DataFrame,
    partition_by: Sequence[str],
    sensors: Sequence[str],
    frames: Sequence[int],
    lag: int,
) -> DataFrame:
    """Add rolling means, rolling standard deviations and deltas per partition, ordered by cycle.

    Spark re-aggregates a sliding frame for every row, whereas ``lag`` is very cheap. A 5-row frame
    is therefore built from five lagged values, a 20-row frame from four lagged 5-row frames, and so
    on. On the feature table this is several times faster than ``avg`` and ``stddev_pop``.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY cycle)"
    lengths, power = set(frames), _RADIX
    while power < max(frames, default=0):
        lengths.add(power)
        power *= _RADIX

    steps = []
    for length in sorted(lengths):
        steps += _merge_sensor_steps(
            _build_trailing_moment_steps(sensor, length, over_clause)
            for sensor in sensors
        )
    # Compute the deltas in the first window pass to avoid an extra one.
    first_step, *remaining_steps = steps or [[]]
    first_step += [
        f"{s} - lag({s}, {lag}) {over_clause} AS {get_delta_name(s, lag)}"
        for s in sensors
    ]
    return _apply_steps(df, [first_step, *remaining_steps]).selectExpr(
        *df.columns,
        *_build_statistic_expressions(sensors, frames),
        *(get_delta_name(s, lag) for s in sensors),
    )


def _with_preceding_block_moments(
    blocked_df: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Add each sensor's moments over the preceding blocks of the series.

    For numerical stability, the sums are taken relative to an anchor: the mean of the first block
    in the series that has values.
    """
    block_aggregates = []
    anchors = {}
    preceding_moments = {}
    for sensor in sensors:
        block_moments = _Moments.columns(sensor, "block")
        block_aggregates += [
            F.count(sensor).alias(block_moments.size),
            stable_mean(sensor).alias(block_moments.mean),
            (F.var_pop(sensor) * F.count(sensor)).alias(block_moments.squares),
        ]
        anchor_column = f"_anchor_{sensor}"
        anchors[anchor_column] = F.first(block_moments.mean, ignorenulls=True).over(
            block_summary_window()
        )

        size, mean, squares = map(F.col, block_moments)
        shifted_mean = mean - F.col(anchor_column)
        total_size, shifted_sum, shifted_squares = (
            F.sum(term).over(preceding_blocks_window())
            for term in (
                size,
                size * shifted_mean,
                squares + size * shifted_mean * shifted_mean,
            )
        )
        mean_offset = F.try_divide(shifted_sum, total_size)
        moments = (
            total_size,
            F.col(anchor_column) + mean_offset,
            F.abs(shifted_squares - shifted_sum * mean_offset),
        )
        preceding_moments |= dict(
            zip(_Moments.columns(sensor, "earlier"), map(F.zeroifnull, moments))
        )
    return with_cross_block_aggregates(
        blocked_df, block_aggregates, anchors, preceding_moments
    )


def with_expanding_features(blocked_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add the expanding mean and standard deviation of each sensor within its series."""
    running_moments, steps_per_sensor = {}, []
    for sensor in sensors:
        size, mean, max_value, variance = (
            aggregate(sensor).over(running_block_window())
            for aggregate in (F.count, F.avg, F.max, F.var_pop)
        )
        # Use the max when all values are equal: summing thousands of them adds rounding error.
        moments = (
            size,
            F.when(variance == 0, max_value).otherwise(mean),
            variance * size,
        )
        preceding, current, combined = (
            _Moments.columns(sensor, segment)
            for segment in ("earlier", "own", EXPANDING_FRAME)
        )
        running_moments |= dict(zip(current, map(F.zeroifnull, moments)))
        steps_per_sensor.append(_combine_moments([preceding, current], into=combined))

    partial_moments_df = _with_preceding_block_moments(blocked_df, sensors).withColumns(
        running_moments
    )
    combined_df = _apply_steps(
        partial_moments_df, _merge_sensor_steps(steps_per_sensor)
    )
    return combined_df.selectExpr(
        *blocked_df.columns, *_build_statistic_expressions(sensors, [EXPANDING_FRAME])
    )
