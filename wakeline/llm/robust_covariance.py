"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

The estimate is the mean and covariance of the subset of a group whose covariance has the smallest determinant.
It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): refit to the points nearest the
current fit until the determinant stops decreasing. Each step is one aggregation over all points. It sums their
moments per narrow distance bin, so the nearest subset is found without sorting or collecting a group.

Every covariance is regularized by adding the identity matrix (cf. Boudt et al., 2020). Features must therefore
be scaled so that a difference of 1 is insignificant; in return, constant features and duplicate points are safe.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log1p,
    min_by,
    struct,
)

from wakeline.operators.lookup import Lookup

# Broadcast estimates up to this size on disk (about 50,000 groups). Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 16 * 2**20

# Each bin is about 0.5% wide in squared distance.
_BINS_PER_LOG_UNIT = 200

# A fit has converged once a step reduces the log-determinant by less than this.
_TOLERANCE = 0.01


class MinimumCovarianceDeterminant:
    """An MCD estimator for points with the columns `group`, `row_id` and `x0`, `x1` and so on.

    The fit uses the `support` fraction of each group, so it is robust to outliers in the remainder.
    """

    def __init__(
        self,
        n_dimensions: int,
        support: float,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        if not 0.5 <= support < 1:
            raise ValueError(
                "The support must be at least a half and less than the whole."
            )
        self._axes = range(n_dimensions)
        self._cells = list(combinations_with_replacement(self._axes, 2))
        self._support = support
        self._max_broadcast_bytes = max_broadcast_bytes
        # Consistency correction: truncating a normal distribution to the support shrinks its covariance by this factor.
        self._consistency = support / chi_square_cdf(
            chi_square_quantile(support, n_dimensions), n_dimensions + 2
        )

    def fit(self, points: DataFrame) -> DataFrame:
        """Return one row per `group` with its size `n`, mean `m<i>`, inverse covariance `p<i>_<j>` and `log_det`.

        C-steps are initialized at the group mean, once with the group covariance and once with the identity.
        The run with the lower final determinant is selected. Groups are fitted independently.
        """
        fits = self._lookup(self._starts(points))
        fit_history = []
        while not fits.table.filter("is_improving").isEmpty():
            fits = self._lookup(
                self._concentrate(
                    fits.attach_to(points, row_id="row_id").filter("is_improving")
                )
            )
            fit_history.append(fits.table)
        candidates = reduce(DataFrame.unionByName, fit_history or [fits.table])
        estimate = struct(
            *(
                name
                for name in candidates.columns
                if name not in ("group", "start", "is_improving")
            )
        )
        best = min_by(estimate, struct(F.round("log_det", 9), "start", "is_improving"))
        return (
            candidates.groupBy("group")
            .agg(best.alias("best"))
            .select("group", "best.*")
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of a point from the estimate joined to its row."""
        terms = [
            f"{1 if i == j else 2} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._cells
        ]
        return F.abs(expr(" + ".join(terms)))

    def _lookup(self, fits: DataFrame) -> Lookup:
        return Lookup(fits, ["group"], self._max_broadcast_bytes)

    def _moments(self) -> dict[str, str]:
        products = {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells}
        return {"weight": "1", **{f"s{i}": f"x{i}" for i in self._axes}, **products}

    def _sums(self) -> list[Column]:
        return [
            expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        sums = points.groupBy("group").agg(*self._sums())
        sums = sums.selectExpr(
            "*", "weight AS n", "explode(array('ellipsoid', 'sphere')) AS start"
        )
        fits = self._estimate(
            sums.withColumn("previous", lit(math.inf)), "if(start = 'sphere', 0, 1)"
        )
        return fits.withColumn("log_det", lit(math.inf))

    def _concentrate(self, points: DataFrame) -> DataFrame:
        """Run one C-step: refit to the nearest points. Points in the bin at the support cutoff get fractional weight."""
        fit_keys = ["group", "start", "n", "previous"]
        distance_bin = floor(log1p(self.squared_distance()) * _BINS_PER_LOG_UNIT).alias(
            "shell"
        )
        bin_sums = (
            points.withColumnRenamed("log_det", "previous")
            .groupBy(*fit_keys, distance_bin)
            .agg(*self._sums())
        )
        n_closer = F.sum("weight").over(
            Window.partitionBy("group", "start").orderBy("shell")
        ) - col("weight")
        bin_fraction = least(
            (ceil(col("n") * self._support) - n_closer) / col("weight"), lit(1.0)
        )
        weighted_sums = [
            expr(f"sum(share * {name}) AS {name}") for name in self._moments()
        ]
        sums = (
            bin_sums.withColumn("share", bin_fraction)
            .filter("share > 0")
            .groupBy(*fit_keys)
            .agg(*weighted_sums)
        )
        return self._estimate(sums, f"{self._consistency}D")

    def _estimate(self, sums: DataFrame, factor: str) -> DataFrame:
        """Compute a fit from moment sums.

        Applying the sweep operator to every axis gives the negated inverse; the pivots multiply to the determinant.
        """
        passthrough_cols = ["group", "start", "n", "previous"]
        fits = sums.selectExpr(
            *passthrough_cols,
            *(f"s{i} / weight AS m{i}" for i in self._axes),
            *(
                f"{factor} * (s{i}_{j} - s{i} * s{j} / weight) / weight + {int(i == j)} AS p{i}_{j}"
                for i, j in self._cells
            ),
            "0D AS log_det",
        )
        passthrough_cols += [f"m{i}" for i in self._axes]
        for axis in self._axes:
            sweep_exprs = [
                f"{_sweep_expr(i, j, axis)} AS p{i}_{j}" for i, j in self._cells
            ]
            fits = fits.selectExpr(
                *passthrough_cols,
                *sweep_exprs,
                f"log_det + ln(p{axis}_{axis}) AS log_det",
            )
        inverse = [f"-p{i}_{j} AS p{i}_{j}" for i, j in self._cells]
        is_improving = f"log_det < previous - {_TOLERANCE} AS is_improving"
        return fits.selectExpr(
            *passthrough_cols, *inverse, "log_det", is_improving
        ).drop("previous")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    total = 0.0
    term = math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
    for step in count(1):
        total += term
        term *= half_value / (shape + step)
        if step > half_value and term < 1e-17:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _sweep_expr(i: int, j: int, axis: int) -> str:
    def cell_name(row: int, column: int) -> str:
        return f"p{min(row, column)}_{max(row, column)}"

    if i == j == axis:
        return f"-1 / {cell_name(axis, axis)}"
    if axis in (i, j):
        return f"{cell_name(i, j)} / {cell_name(axis, axis)}"
    return f"{cell_name(i, j)} - {cell_name(i, axis)} * {cell_name(axis, j)} / {cell_name(axis, axis)}"
