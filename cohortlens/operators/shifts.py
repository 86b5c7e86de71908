"""Days from which a metric's traffic lastingly runs at another level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import half_of_month

#: Least number of days on either side of a shift, and the least change that counts as one, as a factor.
LEAST_DAYS, LEAST_FACTOR = 10, 1.4


def _levels(values: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, float]:
    """The usual value of each half of the month, and how far all values lie from theirs."""
    usual = np.array([np.median(values[half == h]) if (half == h).any() else np.nan for h in (0, 1)])
    return usual, float(np.abs(values - usual[half]).sum())


def _cuts(values: np.ndarray, half: np.ndarray, first: int = 0) -> Iterator[int]:
    """Where a stretch is cut so that two levels fit it best, and then both sides in the same way.

    Shorter stretches may hold too few halves to tell their rhythm from a
    shift, so it is taken out at the first cut.
    """
    best = (_levels(values, half)[1] * 0.9, 0, 0.0)  # a cut has to explain a tenth of what lies off the usual level
    for at in range(LEAST_DAYS, len(values) - LEAST_DAYS + 1):
        (before, left), (after, right) = _levels(values[:at], half[:at]), _levels(values[at:], half[at:])
        steps, rhythms = ((x[np.isfinite(x)]) for x in (after - before, np.array([before[1] - before[0], after[1] - after[0]])))
        if len(steps) and abs(steps.mean()) >= np.log(LEAST_FACTOR):
            best = min(best, (left + right, at, rhythms.mean() if len(rhythms) else 0.0))
    _, at, rhythm = best
    if at:
        level, alike = values - rhythm * half, np.zeros_like(half)
        yield from _cuts(level[:at], alike[:at], first)
        yield first + at
        yield from _cuts(level[at:], alike[at:], first + at)


def find_shifts(values: np.ndarray, half: np.ndarray) -> Iterator[tuple[int, float]]:
    """Index and size of each lasting shift in ``values``, logarithms of daily totals.

    Halves of months are compared with their like, and medians with medians, so
    neither the usual rhythm nor single heavy days count.
    """
    bounds = [0, *_cuts(values, half), len(values)]
    for start, at, end in zip(bounds, bounds[1:], bounds[2:]):
        step = _levels(values[at:end], half[at:end])[0] - _levels(values[start:at], half[start:at])[0]
        step = step[np.isfinite(step)]  # short stretches may have no half in common
        yield at, float(step.mean() if len(step) else np.median(values[at:end]) - np.median(values[start:at]))


def _shifts(days: pa.Table) -> pa.Table:
    days = days.sort_by("day")
    found = list(find_shifts(np.log(days.column("total").to_numpy()), days.column("half").to_numpy()))
    return pa.table({"Metric": pa.array([days.column("Metric")[0].as_py()] * len(found), pa.string()),
                     "shift_day": pa.array([days.column("day")[i].as_py() for i, _ in found], pa.date32()),
                     "ratio": pa.array([float(np.exp(size)) for _, size in found], pa.float64())})


def traffic_shifts(hourly: DataFrame) -> DataFrame:
    """Metric, shift_day and ratio of each lasting shift in ``hourly`` totals.

    What one task gets is a metric's daily totals, one row per day of the
    calendar whatever the traffic. Days without a positive total are passed over.
    """
    days = hourly.groupBy("Metric", F.to_date("hour_start").alias("day")).agg(F.sum("total").cast("double").alias("total")).where("total > 0")
    half = (half_of_month("day") == "SecondHalf").cast("int").alias("half")
    return days.select("Metric", "day", "total", half).groupBy("Metric").applyInArrow(_shifts, "Metric string, shift_day date, ratio double")
