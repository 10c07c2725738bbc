"""Per-group regression: least squares, hinge (piecewise linear) and least absolute deviations."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


class LinearFit(NamedTuple):
    """A least squares fit, as column expressions over a shared set of running moments."""

    n: Column
    x_span: Column
    y_span: Column
    slope: Column
    intercept: Column
    r: Column
    rmse: Column

    def at(self, x: str) -> Column:
        return self.intercept + self.slope * F.col(x)


def least_squares(
    x: str,
    y: str,
    over: WindowSpec | None = None,
    slope_range: tuple[float, float] | None = None,
    ridge: float = 0.0,
) -> LinearFit:
    """Regress ``y`` on ``x`` using aggregates, or window functions if ``over`` is given.

    In each row, both values must be set or both null. A constant ``x`` gives a null slope where
    Spark's ``corr`` would raise. ``slope_range`` constrains the fitted slope to that range.
    ``ridge`` is added to the variance of ``x``, shrinking poorly supported slopes towards zero.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    moments = (F.var_pop(x), F.var_pop(y), F.covar_pop(x, y), F.avg(x), F.avg(y))
    var_x, var_y, covariance, mean_x, mean_y = map(apply_window, moments)
    slope = F.try_divide(covariance, var_x + ridge)
    if slope_range:
        slope = F.least(F.greatest(slope, F.lit(slope_range[0])), F.lit(slope_range[1]))
    mse = var_y - 2 * slope * covariance + slope * slope * var_x
    return LinearFit(
        n=apply_window(F.count(x)),
        x_span=apply_window(F.max(x)) - apply_window(F.min(x)),
        y_span=apply_window(F.max(y)) - apply_window(F.min(y)),
        slope=slope,
        intercept=mean_y - slope * mean_x,
        r=F.try_divide(covariance, F.sqrt(var_x) * F.sqrt(var_y)),
        # Floating-point rounding can make the MSE of a perfect fit slightly negative.
        rmse=F.sqrt(F.abs(mse)),
    )


def fit_hinge(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    knots: Sequence[float],
    max_slope: float,
) -> DataFrame:
    """Fit ``y = base + slope * max(knot - x, 0)`` per group, choosing the knot with the lowest RMSE.

    Returns ``n``, ``knot``, ``base``, ``slope`` and ``rmse``. For a fixed knot the fit has a
    closed form, so all candidate knots are evaluated in one aggregation.
    """
    candidates_df = df.withColumn(
        "knot", F.explode(F.lit([float(knot) for knot in knots]))
    )
    candidates_df = candidates_df.withColumn(
        "_below", F.greatest(F.col("knot") - F.col(x), F.lit(0.0))
    )
    fit = least_squares("_below", y, slope_range=(0.0, float(max_slope)))
    fit_struct = F.struct(
        fit.rmse.alias("rmse"),
        "knot",
        fit.n.alias("n"),
        fit.intercept.alias("base"),
        fit.slope.alias("slope"),
    )
    knot_fits_df = candidates_df.groupBy(*keys, "knot").agg(fit_struct.alias("_fit"))
    return (
        knot_fits_df.groupBy(*keys)
        .agg(F.min("_fit").alias("_best"))
        .select(*keys, "_best.*")
    )


def fit_least_absolute_deviations(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit the line that minimizes the mean absolute residual for each group.

    Returns ``n``, ``slope``, ``intercept`` and ``mean_abs_error``. Each group is fitted in
    memory, so use this only for groups of bounded size, such as a site's daily rows.
    """

    def fit_group(xs: np.ndarray, ys: np.ndarray) -> tuple[float, float, float]:
        # Bisect on the slope: with the median residual as intercept, the error is convex in it.
        # The error decreases while the points above the line have a larger x sum than those below.
        half, x_span = len(xs) // 2, np.ptp(xs)
        high = (len(xs) + 1) * np.ptp(ys) / x_span if x_span else 0.0
        low, slope = -high, 0.0
        while (high - low) * x_span > 1e-9 and low < slope < high:
            xs_by_residual = xs[np.argsort(ys - slope * xs)]
            if xs_by_residual[-half:].sum() > xs_by_residual[:half].sum():
                low = slope
            else:
                high = slope
            slope = (low + high) / 2
        intercept = np.median(ys - slope * xs)
        return slope, intercept, np.abs(ys - slope * xs - intercept).mean()

    @F.pandas_udf("slope double, intercept double, mean_abs_error double")
    def fit_groups_udf(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_group, xs, ys), columns=["slope", "intercept", "mean_abs_error"]
        )

    grouped_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(x, y))).alias("_xy")
    )
    fitted_df = grouped_df.withColumn(
        "_line", fit_groups_udf(F.col("_xy")[x], F.col("_xy")[y])
    )
    return fitted_df.select(*keys, F.size("_xy").cast("long").alias("n"), "_line.*")
