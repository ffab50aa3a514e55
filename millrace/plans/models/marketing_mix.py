"""Marketing mix model: daily revenue = seasonal baseline + one effect per paid group + residual.

Spend is modelled with geometric adstock: each day retains the fraction `carry_over` of the previous day's adstock.
Its effect saturates, reaching half of its maximum at an adstock of `half_saturation_usd`, and is never
negative. Unlike attribution, this can credit ads for revenue that arrives through other channels.

Ads may increase order count or order value. The two are fitted separately and multiplied: counts are far
less noisy than revenue, where a single outlier order would mask any effect.

In total revenue, noise from the large unpaid channels masks these effects. Each channel group's revenue
is therefore fitted separately, in a task that holds one row per day, and the results are summed.
"""

from __future__ import annotations

import sys
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    expr,
    lit,
    map_from_entries,
    sqrt,
    struct,
    unix_date,
    when,
)

from millrace.functions.channels import DISPLAY, GROUPS, PAID_SEARCH
from millrace.functions.measures import sum_usd
from millrace.plans.layers.facts import read_additive_fact
from millrace.plans.models.evaluation import publish_report
from millrace.sources.scratch import materialise
from millrace.sources.store import Table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIX_EFFECTS = Table("marketing_mix_effects")

# Paid channel groups, keyed by column prefix.
AD_CHANNELS = {"paid_search": PAID_SEARCH, "display": DISPLAY}

# Search grid for the response curve parameters. Half saturation is in multiples of the mean daily spend.
CARRY_OVER_RATES = (0.0, 0.2, 0.4, 0.6, 0.8)
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)

# Knot spacing of the piecewise linear baseline, which captures seasonality but not individual campaigns.
DAYS_PER_KNOT = 28

# Daily order values are capped at this quantile. One in every N weeks is held out to compute the reported error.
_VALUE_QUANTILE = 0.99
_HELD_OUT_WEEKS = 5

_SPEND_COLUMNS = [f"{ad}_spend_usd" for ad in AD_CHANNELS]
_CONTRIBUTION_COLUMNS = ["baseline_usd", *(f"{ad}_effect_usd" for ad in AD_CHANNELS)]
_SHAPE_COLUMNS = [
    f"{ad}_{name}"
    for ad in AD_CHANNELS
    for name in ("carry_over", "half_saturation_usd")
]
_ERROR_COLUMNS = ["held_out_error_usd", "flat_error_usd"]


class _ResponseCurve(NamedTuple):
    """Response curve parameters and the fraction of the maximum effect reached on each day."""

    carry_over: float | None
    half_saturation_usd: float | None
    reached: np.ndarray


class _FitResult(NamedTuple):
    """A daily series decomposed into a baseline and one effect column per paid group."""

    baseline: np.ndarray
    effects: np.ndarray
    responses: tuple[_ResponseCurve, ...]


def decompose_revenue_by_group(fact: DataFrame) -> DataFrame:
    """Return revenue, baseline, ad effects and curve parameters per channel group for each day with sessions."""
    spend = col("spend_usd")
    group = col("channel_group")
    days = (
        fact.where("activity_date IS NOT NULL")
        .groupBy(unix_date("activity_date").alias("day_no"))
        .agg(
            expr("bool_or(sessions > 0 OR revenue_usd != 0) AS has_sessions"),
            bool_or(spend != 0).alias("has_spend"),
            *(
                sum_usd(when(group == name, spend)).alias(f"{ad}_spend_usd")
                for ad, name in AD_CHANNELS.items()
            ),
            map_from_entries(
                collect_list(struct(group, struct("purchases", "revenue_usd")))
            ).alias("sales"),
        )
    )
    panel = days.withColumn("channel_group", explode(lit(list(GROUPS)))).withColumn(
        "own", col("sales")[group]
    )
    metrics_ddl = ", ".join(
        f"{name} double"
        for name in (
            "revenue_usd",
            *_SPEND_COLUMNS,
            *_CONTRIBUTION_COLUMNS,
            *_SHAPE_COLUMNS,
            *_ERROR_COLUMNS,
        )
    )
    decomposition = (
        panel.select(
            "day_no",
            "channel_group",
            "has_sessions",
            "has_spend",
            "own.*",
            *_SPEND_COLUMNS,
        )
        .fillna(0)
        .groupBy("channel_group")
        .applyInPandas(
            _decompose_group_revenue, f"day_no int, channel_group string, {metrics_ddl}"
        )
    )
    return decomposition.select(
        date_from_unix_date("day_no").alias("activity_date"), *decomposition.columns[1:]
    )


def aggregate_daily_mix(decomposition: DataFrame) -> DataFrame:
    """Sum the output of `decompose_revenue_by_group` per day. Baseline, effects and residual add up to revenue."""
    days = decomposition.groupBy("activity_date", *_SPEND_COLUMNS).agg(
        sum_usd("revenue_usd").alias("revenue_usd"),
        *(sum_usd(name).alias(name) for name in _CONTRIBUTION_COLUMNS),
    )
    return days.withColumn(
        "unexplained_usd", expr(" - ".join(("revenue_usd", *_CONTRIBUTION_COLUMNS)))
    )


def summarise_fitted_effects(decomposition: DataFrame) -> DataFrame:
    """Sum the output of `decompose_revenue_by_group` per channel group.

    Curve parameters are null where no effect was found. The error columns hold the RMSE on held-out weeks
    of a model refitted without those weeks and of a constant mean prediction.
    """
    return decomposition.groupBy("channel_group", *_SHAPE_COLUMNS).agg(
        *(sum_usd(name).alias(name) for name in _CONTRIBUTION_COLUMNS),
        *(sqrt(avg(col(name) ** 2)).alias(name) for name in _ERROR_COLUMNS),
    )


def marketing_mix_model(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Decompose daily revenue into a seasonal baseline and the incremental revenue from each paid group's spend."""
    decomposition = materialise(
        decompose_revenue_by_group(read_additive_fact(spark, source_dir)), "mix"
    )
    publish_report(MIX_EFFECTS, summarise_fitted_effects(decomposition), report_dir)
    return aggregate_daily_mix(decomposition)


def _decompose_group_revenue(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day_no", ignore_index=True)
    if not days["has_sessions"].any():
        return pd.DataFrame()
    # Outside the spend feed's date range, missing spend is unknown rather than zero.
    covered = (
        days["has_sessions"]
        & days["has_spend"].cummax()
        & days["has_spend"][::-1].cummax()[::-1]
    )
    fit_mask = (covered if covered.any() else days["has_sessions"]).to_numpy()
    fit = _fit_revenue(days, fit_mask)
    days["baseline_usd"] = fit.baseline
    for ad, response, effect in zip(
        AD_CHANNELS, fit.responses, fit.effects.T, strict=True
    ):
        days[f"{ad}_effect_usd"] = effect
        days[f"{ad}_carry_over"] = response.carry_over
        days[f"{ad}_half_saturation_usd"] = response.half_saturation_usd

    days[_ERROR_COLUMNS] = np.nan
    train_mask = fit_mask & (days["day_no"].to_numpy() // 7 % _HELD_OUT_WEEKS > 0)
    if train_mask.any():
        train_fit = _fit_revenue(days, train_mask)
        held_out_revenue = days["revenue_usd"].where(fit_mask & ~train_mask)
        days["held_out_error_usd"] = (
            held_out_revenue - train_fit.baseline - train_fit.effects.sum(axis=1)
        )
        days["flat_error_usd"] = (
            held_out_revenue - days["revenue_usd"][train_mask].mean()
        )
    return days[days["has_sessions"]].drop(
        columns=["has_sessions", "has_spend", "purchases"]
    )


def _fit_revenue(days: pd.DataFrame, fit_mask: np.ndarray) -> _FitResult:
    """Fit revenue as order count times order value.

    Incremental orders are valued at the baseline order value, and the uplift in value applies to all orders.
    Each effect reports its order count response curve, falling back to its order value curve.
    """
    purchases = days["purchases"].clip(lower=0).to_numpy()
    revenue = days["revenue_usd"].to_numpy()
    # Ads are assumed to drive visits in their own group; all other effects incur a complexity penalty.
    orders_fit = _fit_weighted_least_squares(
        days,
        fit_mask,
        purchases[fit_mask],
        np.ones(fit_mask.sum()),
        expected=days["channel_group"][0],
    )
    sales_mask = fit_mask & (purchases > 0)
    if not sales_mask.any():
        return orders_fit
    order_values = revenue[sales_mask] / purchases[sales_mask]
    order_values = np.minimum(order_values, np.quantile(order_values, _VALUE_QUANTILE))
    value_fit = _fit_weighted_least_squares(
        days, sales_mask, order_values, purchases[sales_mask]
    )
    value_uplift = purchases[sales_mask] @ value_fit.effects[sales_mask].sum(axis=1)
    baseline_value = max(
        0, (revenue[fit_mask].sum() - value_uplift) / purchases[sales_mask].sum()
    )
    baseline_orders = np.maximum(orders_fit.baseline, 0)
    total_orders = baseline_orders + orders_fit.effects.sum(axis=1)
    return _FitResult(
        baseline_orders * baseline_value,
        orders_fit.effects * baseline_value + total_orders[:, None] * value_fit.effects,
        tuple(
            a if a.reached.any() else b
            for a, b in zip(orders_fit.responses, value_fit.responses, strict=True)
        ),
    )


def _fit_weighted_least_squares(
    days: pd.DataFrame,
    fit_mask: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    expected: str = "",
) -> _FitResult:
    """Fit weighted least squares on the `fit_mask` days, selecting curves by the Bayesian information criterion.

    An effect must reduce the squared error by a penalty factor, unless its paid group is the `expected` one.
    """
    day_numbers = days["day_no"].to_numpy()
    sqrt_weights = np.sqrt(weights)
    seasonal = _build_seasonal_terms(day_numbers, fit_mask)
    design_matrix = seasonal[fit_mask] * sqrt_weights[:, None]
    design_pinv = np.linalg.pinv(design_matrix)
    penalties = [
        1 if name == expected else len(target) ** (2 / len(target))
        for name in AD_CHANNELS.values()
    ]
    epsilon = 1e-12 * weights @ target**2

    def deseasonalise(series: np.ndarray) -> np.ndarray:
        weighted = (series.T * sqrt_weights).T
        return weighted - design_matrix @ (design_pinv @ weighted)

    fits = []
    for responses in product(
        *(
            _build_candidate_responses(
                day_numbers, days[name].clip(lower=0).to_numpy(), fit_mask
            )
            for name in _SPEND_COLUMNS
        )
    ):
        saturation = np.column_stack([response.reached for response in responses])
        coefficients = np.linalg.lstsq(
            deseasonalise(saturation[fit_mask]).round(10), deseasonalise(target)
        )[0]
        baseline_target = target - saturation[fit_mask] @ coefficients
        has_effect = saturation[fit_mask].any(axis=0)
        if not has_effect.any() or (
            coefficients.min() >= 0 and baseline_target.mean() >= 0
        ):
            error = (
                np.square(deseasonalise(baseline_target)).sum() + epsilon
            ) * np.prod(penalties, where=has_effect)
            fits.append(
                (
                    error,
                    _FitResult(
                        seasonal @ (design_pinv @ (baseline_target * sqrt_weights)),
                        saturation * coefficients,
                        responses,
                    ),
                )
            )
    return min(fits, key=lambda fit: fit[0])[1]


def _build_seasonal_terms(day_numbers: np.ndarray, fit_mask: np.ndarray) -> np.ndarray:
    """Build the design matrix for a piecewise linear trend plus weekday offsets."""
    knots = np.unique(
        np.quantile(
            day_numbers[fit_mask],
            np.linspace(0, 1, fit_mask.sum() // DAYS_PER_KNOT + 2),
        )
    )
    spline_basis = [
        np.interp(day_numbers, knots, unit_vector) for unit_vector in np.eye(len(knots))
    ]
    return np.column_stack(
        [*spline_basis, *(day_numbers % 7 == weekday for weekday in range(1, 7))]
    )


def _build_candidate_responses(
    day_numbers: np.ndarray, spend: np.ndarray, fit_mask: np.ndarray
) -> list[_ResponseCurve]:
    """Return the no-effect curve and one curve per grid point. Adstock includes spend before the first session."""
    mean_spend = spend[fit_mask].mean()
    responses = [_ResponseCurve(None, None, np.zeros(len(spend)))]
    for carry_over in CARRY_OVER_RATES if mean_spend > 0 else ():
        adstock = (1 - carry_over) * spend
        for i, elapsed_days in enumerate(np.diff(day_numbers), 1):
            adstock[i] += carry_over**elapsed_days * adstock[i - 1]
        half_saturations = mean_spend * np.array(HALF_SATURATIONS)
        responses += [
            _ResponseCurve(carry_over, half_sat, adstock / (adstock + half_sat))
            for half_sat in half_saturations
        ]
    return responses
