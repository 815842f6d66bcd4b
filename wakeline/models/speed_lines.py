"""Linear regression of speed on altitude for each aircraft type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    covar_pop,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
)

from wakeline.models.profiles import filter_valid_motion
from wakeline.operators.lookup import Lookup

MIN_REPORTS_PER_TYPE = 30

# A report is an outlier if its absolute residual exceeds both thresholds.
OUTLIER_RMSES = 3
OUTLIER_KNOTS = 1


def speed_altitude_fit(observations: DataFrame) -> DataFrame:
    """Fit speed (knots) against altitude (thousands of feet) by least squares for each type, and count outliers.

    All fits come from a single aggregation of moments, so no task has to process all rows of a common type.
    """
    valid_observations = filter_valid_motion(observations.filter(col("t") != ""))
    reports = valid_observations.select(
        "obs_id", col("t").alias("type"), "altitude", "speed"
    )
    y, x = col("speed"), col("altitude") / 1_000
    residual_variance = var_pop(y) - regr_slope(y, x) * covar_pop(y, x)
    fits = (
        reports.distinct()
        .groupBy("type")
        .agg(
            count("*").alias("n_reports"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("slope"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
            (F.max("altitude") > F.min("altitude")).alias("is_determined"),
        )
        .filter((col("n_reports") >= MIN_REPORTS_PER_TYPE) & col("is_determined"))
        .drop("is_determined")
    )
    abs_residual = F.abs(y - (col("intercept") + col("slope") * x))
    is_outlier = abs_residual > greatest(
        OUTLIER_RMSES * col("rmse"), lit(OUTLIER_KNOTS)
    )
    fit_lookup = Lookup(fits, ["type"])
    outliers = fit_lookup.attach_to(reports).filter(is_outlier)
    outlier_counts = outliers.groupBy("type").agg(
        count_distinct("obs_id").alias("n_outliers")
    )
    return fit_lookup.table.join(outlier_counts, "type", "left").fillna(0, "n_outliers")
