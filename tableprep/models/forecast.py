"""Forecast a year of monthly award volume per class."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.badges.spec import BADGE_CLASSES, has_class
from tableprep.functions.columns import total
from tableprep.functions.times import truncate_to_day, truncate_to_month
from tableprep.operators.profiling import group_sizes
from tableprep.sources.local import create_local_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-year exponential decay factors for the weights. Growth changes faster than seasonality.
_GROWTH_MEMORY, _SEASON_MEMORY = 0.6, 0.85
# Fraction of recent annual growth that is expected to continue.
_DAMPING = 0.75


def forecast_awards(awards: DataFrame, year: int) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``year_before`` counts per class and month of ``year``.

    Spark aggregates awards into daily counts, then a model is fitted per class on all history before
    ``year``, with weights that decay with age. The model has a level, damped growth, weekday weights
    and any seasonality distinguishable from noise. Medians make the fit robust to backfills, outages
    and outlier dates.
    """
    awards_to_date = awards.where(has_class() & (F.col("badge_year") <= year))
    daily_counts = group_sizes(
        awards_to_date.withColumn("day", truncate_to_day(F.col("date"))),
        "badge_class",
        "day",
    )
    all_classes = create_local_df(
        awards.sparkSession, zip(BADGE_CLASSES), "badge_class int"
    )
    training_counts = daily_counts.where(F.year("day") < year).withColumn(
        "day", F.unix_date("day")
    )
    history = training_counts.unionByName(all_classes, allowMissingColumns=True)
    forecasts = history.groupBy("badge_class").applyInPandas(
        _make_forecaster(year), "badge_class int, month_start date, forecast double"
    )

    is_forecast_year = F.year("day") == year
    month = truncate_to_month(F.col("day"))
    observed = daily_counts.where(F.year("day") >= year - 1).select(
        "badge_class",
        F.when(is_forecast_year, month)
        .otherwise(F.add_months(month, 12))
        .alias("month_start"),
        F.when(is_forecast_year, F.col("n")).alias("actual"),
        F.when(~is_forecast_year, F.col("n")).alias("year_before"),
    )
    return (
        observed.unionByName(forecasts, allowMissingColumns=True)
        .groupBy("badge_class", "month_start")
        .agg(
            *[total(name).alias(name) for name in ("actual", "year_before", "forecast")]
        )
    )


def _make_forecaster(year: int):
    def forecast_class(daily_counts: pd.DataFrame) -> pd.DataFrame:
        observed = daily_counts.dropna()
        day = observed["day"].to_numpy(np.int64)
        counts = observed["n"].to_numpy(float)
        month = day.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64)
        first_forecast_month = 12 * (year - 1970)
        years = np.union1d(month // 12, [year - 1971, year - 1970])

        # A month's exposure is its number of days, each weighted by its weekday's relative volume.
        capped = np.minimum(counts, np.quantile(counts, 0.99) if counts.size else 0)
        recency_weights = _SEASON_MEMORY ** ((first_forecast_month - month) // 12)
        weekday_totals = np.bincount(day % 7, capped * recency_weights, minlength=7) + 1
        months = (12 * years[:, None] + np.arange(12)).astype("datetime64[M]")
        starts, ends = (
            bound.astype("datetime64[D]").astype(int) for bound in (months, months + 1)
        )
        calendar = starts[..., None] + np.arange(31)
        weights = (weekday_totals / weekday_totals.mean())[calendar % 7]
        exposure = np.where(calendar < ends[..., None], weights, 0).sum(axis=-1)

        totals = np.zeros(exposure.shape)
        np.add.at(totals, (np.searchsorted(years, month // 12), month % 12), counts)
        rates = _forecast_monthly_rates(
            (totals / exposure)[:-1], years[-2] - years[:-1]
        )
        return pd.DataFrame(
            {
                "badge_class": daily_counts["badge_class"].iloc[0],
                "month_start": months[-1].astype("datetime64[D]").tolist(),
                "forecast": rates * exposure[-1],
            }
        )

    return forecast_class


def _forecast_monthly_rates(rates: np.ndarray, ages: np.ndarray) -> np.ndarray:
    """Forecast the next 12 monthly rates. ``rates`` has one row per year, and the last has age 0."""
    is_active = np.median(rates, axis=1) > 0
    if not is_active[-1] or is_active.sum() < 2:
        return np.full(12, np.median(rates[-1]))
    rates, ages = rates[is_active], ages[is_active]
    has_prior_rate = rates[:-1] > 0
    annual_growth = (rates[1:] / np.where(has_prior_rate, rates[:-1], 1)) ** (
        -1 / np.diff(ages)
    )[:, None]
    weights = has_prior_rate * (_GROWTH_MEMORY ** ages[1:])[:, None]
    growth = np.clip(_weighted_median(annual_growth.ravel(), weights.ravel()), 0.5, 2)

    # Remove the within-year trend, then express each month relative to its year's level.
    midyear_offsets = (np.arange(12) - 5.5) / 12
    detrended = rates / growth**midyear_offsets
    seasonal_ratios = detrended / np.median(detrended, axis=1, keepdims=True)
    weights = _SEASON_MEMORY**ages
    seasonality = np.array(
        [_weighted_median(month_ratios, weights) for month_ratios in seasonal_ratios.T]
    )
    noise_variance = (
        np.pi
        / 2
        * (1.4826 * np.median(np.abs(np.diff(seasonal_ratios, axis=0)))) ** 2
        / 2
    )
    effective_years = weights.sum() ** 2 / (weights**2).sum()
    shrinkage_factor = max(
        1 - noise_variance / effective_years / max(seasonality.var(), 1e-12), 0
    )
    seasonality = np.maximum(1 + shrinkage_factor * (seasonality - 1), 0)

    level = np.median(detrended[-1][seasonality > 0] / seasonality[seasonality > 0])
    return level * growth ** (0.5 + _DAMPING * (0.5 + midyear_offsets)) * seasonality


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    cumulative_weights = weights[order].cumsum()
    return values[order][
        np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)
    ]
