"""The generalised Lomb-Scargle periodogram (Zechmeister and Kürster, 2009) of each key's time series.

The fit at a frequency needs only three weighted sums of complex phases. The sums are additive, so a long
series is aggregated in chunks across many tasks, while a short series is processed in a single task.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_on_key
from skyledger.sinks.scratch import materialize_and_count

# Pickle this module by value so that executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sinusoid with less variance than this over the measurements is constant up to rounding error, so it is ignored.
_MIN_VARIANCE = 1e-11
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrialPeriods:
    """The periods ``span / k`` for every integer k from ``fewest_cycles`` to ``most_cycles``."""

    span: float = 200.0
    fewest_cycles: int = 20
    most_cycles: int = 1000

    @property
    def cycles(self) -> np.ndarray:
        return np.arange(self.fewest_cycles, self.most_cycles + 1)

    def sums(self, points: np.ndarray) -> np.ndarray:
        """Compute the weighted sums of flattened (time, value, weight) triples. They are additive across chunks.

        Each frequency is a coarse step plus a fine step, so a product of two small matrices covers all of them.
        Sinusoids are measured relative to time 0, so points at time 0 do not contribute to the phase sums.
        """
        time, value, weight = points.reshape(-1, 3).T
        n_fine = math.isqrt(len(self.cycles))
        masked_weight = weight * (time != 0)
        angle = 2j * np.pi * np.fmod(time, self.span) / self.span
        coarse = np.exp(np.outer(self.cycles[::n_fine], angle))
        fine = np.exp(np.outer(angle, np.arange(n_fine)))
        phases = [
            (coarse * masked_weight) @ fine,
            (coarse**2 * masked_weight) @ fine**2,
            (coarse * masked_weight * value) @ fine,
        ]
        totals = [
            weight.sum(),
            weight @ value,
            weight @ value**2,
            masked_weight.sum(),
            masked_weight @ value,
        ]
        return np.concatenate(
            [totals, *(sums.ravel()[: len(self.cycles)].view(float) for sums in phases)]
        )

    def peak(self, sums: np.ndarray) -> dict[str, float]:
        """Return the peak ``power`` (fraction of variance explained) and its ``period``, the longest if tied."""
        _, mean, mean_square, masked_weight, masked_value = sums[:5] / sums[0]
        phase, double_phase, value_phase = (
            (sums[5:] / sums[0]).view(complex).reshape(3, -1)
        )
        centre = phase - masked_weight
        total_var = -2 * centre.real - np.abs(centre) ** 2
        pseudo_var = double_phase - 2 * phase + masked_weight - centre**2
        # Rotating by half the angle of the pseudo-variance decorrelates cosine and sine, so each is fitted separately.
        covariance = (value_phase - masked_value - mean * centre) * np.exp(
            -0.5j * np.angle(pseudo_var)
        )
        variances = (
            np.stack([total_var + np.abs(pseudo_var), total_var - np.abs(pseudo_var)])
            / 2
        )
        variances[variances <= _MIN_VARIANCE * masked_weight] = np.inf
        explained = (
            covariance.real**2 / variances[0] + covariance.imag**2 / variances[1]
        )
        powers = np.minimum(
            explained / max(mean_square - mean**2, np.finfo(float).tiny), 1
        )
        peak_index = np.argmax(powers >= powers.max() - _TIE_TOLERANCE)
        return {
            "power": powers[peak_index],
            "period": self.span / self.cycles[peak_index],
        }


def find_best_periods(
    df: DataFrame, key: str, trials: TrialPeriods, min_times: int, chunk_size: int
) -> DataFrame:
    """Return each key's ``n_values`` and the ``power`` and ``period`` of its periodogram peak.

    Expects the key and finite ``time``, ``value`` and ``error`` columns, with ``error`` above 0.
    Keys with fewer than ``min_times`` distinct times, or with a constant value, are dropped. The input
    is scanned several times, and a task holds about ``chunk_size`` rows of a key at once.
    """
    series_stats, n_long = materialize_and_count(
        _summarize_series(df, key, min_times), F.col("n_values") > chunk_size
    )
    # Normalise to the most precise measurement so that extreme weights or offsets do not cause precision loss.
    point = F.array(
        F.col("time") - F.col("best.time"),
        (F.col("value") / 2 - F.col("best.value") / 2) / F.col("half_range"),
        (F.col("best.error") / F.col("error")) ** 2,
    )
    chunk_id = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("n_values") / chunk_size))
    chunks = (
        join_on_key(df, series_stats, key)
        .groupBy(key, "n_values", chunk_id)
        .agg(F.flatten(F.collect_list(point)).alias("points"))
    )

    peak_schema = "power double, period double"
    is_long = F.col("n_values") > chunk_size
    peak_udf = _make_array_udf(
        lambda points: trials.peak(trials.sums(points)), peak_schema
    )
    peaks = chunks.filter(~is_long).select(
        key, "n_values", peak_udf("points").alias("peak")
    )
    if n_long:
        merged_sums = (
            chunks.filter(is_long)
            .select(
                key,
                "n_values",
                F.posexplode(_make_array_udf(trials.sums, "array<double>")("points")),
            )
            .groupBy(key, "n_values", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy(key, "n_values")
            .agg(
                F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                    "sums"
                )
            )
        )
        peaks = peaks.union(
            merged_sums.select(
                key, "n_values", _make_array_udf(trials.peak, peak_schema)("sums")
            )
        )
    return peaks.select(key, "n_values", "peak.*")


def _make_array_udf(
    func: Callable[[np.ndarray], object], return_type: str
) -> Callable[[str], Column]:
    return F.arrow_udf(
        lambda batch: pa.array([func(row.values.to_numpy()) for row in batch]),
        return_type,
    )


def _summarize_series(df: DataFrame, key: str, min_times: int) -> DataFrame:
    """Return each eligible key's ``n_values``, half its value range, and its most precise (``best``) measurement."""
    return (
        df.groupBy(key)
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct(F.col("time") + 0.0).alias("n_times"),
            (F.max("value") / 2 - F.min("value") / 2).alias("half_range"),
            F.min(F.struct("error", "time", "value")).alias("best"),
        )
        .filter((F.col("n_times") >= min_times) & (F.col("half_range") > 0))
    )
