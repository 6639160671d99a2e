"""Predict bulk load duration from table and row counts using ordinary least squares."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_and, col, count, covar_pop, lit

from ledgerferry.functions.dates import seconds_between
from ledgerferry.loadlog.outcomes import parse_table_stats

FEATURE_COLUMNS = ["n_tables", "n_rows"]
# Features whose correlation is within rounding error of 1 are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-13


def successful_loads(log_df: DataFrame) -> DataFrame:
    """Return the table count, row count and duration in seconds of each successful load.

    A load is successful if it has a summary and all of its exit codes are 0.
    """
    sizes = (
        parse_table_stats(log_df)
        .groupBy("load_id")
        .agg(count("*").alias("n_tables"), F.sum("imported").alias("n_rows"))
    )
    timings = log_df.groupBy("load_id").agg(
        seconds_between(F.min("logged_at"), F.max("logged_at")).alias("seconds"),
        bool_and(col("exit_code") == 0).alias("succeeded"),
    )
    return sizes.join(timings, "load_id").filter("succeeded").drop("succeeded")


def fit(loads: DataFrame) -> dict[str, float]:
    """Fit the model and return the `intercept` and each feature's coefficient.

    Spark aggregates the loads to means and covariances. The resulting small system is solved with
    a pseudo-inverse, which gives a least-squares fit even when singular (e.g. a constant feature).
    """
    variables = [*FEATURE_COLUMNS, "seconds"]
    moments = loads.select(
        array(*[avg(name) for name in variables]),
        array(*[array(*[covar_pop(a, b) for b in variables]) for a in FEATURE_COLUMNS]),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    stddevs[stddevs == 0] = 1
    corr_pinv = np.linalg.pinv(
        cov_xx / np.outer(stddevs, stddevs), COLLINEARITY_TOLERANCE
    )
    slopes = corr_pinv @ (cov_xy / stddevs) / stddevs
    intercept = means[-1] - slopes @ means[:-1]
    return {
        "intercept": float(intercept),
        **dict(zip(FEATURE_COLUMNS, slopes.tolist(), strict=True)),
    }


def predicted_seconds(coefficients: dict[str, float]) -> Column:
    """Return the predicted duration of a past or planned load from its feature columns."""
    terms = (col(name) * coefficients[name] for name in FEATURE_COLUMNS)
    return sum(terms, lit(coefficients["intercept"])).alias("predicted_seconds")
