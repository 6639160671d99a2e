"""Predict ticket resolution time using ridge regression on log-transformed hours."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    expm1,
    greatest,
    lit,
    log1p,
    std,
    trim,
    when,
)

from ledgerferry.functions.dates import (
    CALENDAR_START_DATE,
    midnight_literal,
    seconds_between,
)
from ledgerferry.functions.text import to_int_flag, latin_collation_key
from ledgerferry.marts.labels import TICKET_PRIORITIES
from ledgerferry.models.fitting import constant_model, fit_regression
from ledgerferry.reports.support import has_resolution_time
from ledgerferry.sources.scratch import materialize

# Known severities are the strongest predictors, so one-hot encode them to avoid hash collisions.
SEVERITIES = [code.lower() for code in TICKET_PRIORITIES]
CATEGORICAL_FEATURES = ["type_code", "assignee", "entity", "weekday"]
# L2 regularization strength, as an equivalent number of tickets. Limits overfitting to rare values.
PRIOR_STRENGTH = 30


def fit(tickets: DataFrame) -> PipelineModel:
    """Train the model on tickets with a known resolution time."""
    label = log1p(resolution_hours()).alias("label")
    train_df = materialize(
        _describe(tickets)
        .select(*SEVERITIES, *CATEGORICAL_FEATURES, label)
        .filter("label IS NOT NULL")
    )
    n_tickets, mean, stddev = train_df.select(
        count("*"), avg("label"), std("label")
    ).first()
    baseline = constant_model("prediction", mean or 0.0)
    if not stddev:
        return baseline
    estimator = GeneralizedLinearRegression(
        family="gaussian", regParam=PRIOR_STRENGTH / n_tickets
    )
    return (
        fit_regression(train_df, SEVERITIES, CATEGORICAL_FEATURES, estimator)
        or baseline
    )


def score(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Return each ticket's predicted resolution hours, along with actual hours where known."""
    return model.transform(_describe(tickets)).select(
        col("rowid").alias("ticket_id"),
        resolution_hours().alias("actual_hours"),
        expm1(greatest("prediction", lit(0.0))).alias("predicted_hours"),
    )


def resolution_hours() -> Column:
    """Return hours to resolution, or null if unresolved or the opening date is implausible."""
    opened_at = col("datec")
    hours = seconds_between(opened_at, col("date_close")) / 3600
    return when(
        has_resolution_time() & (opened_at >= midnight_literal(CALENDAR_START_DATE)),
        hours,
    )


def _describe(tickets: DataFrame) -> DataFrame:
    """Add feature columns. None reveals the ticket's outcome, which avoids target leakage."""
    severity = trim(latin_collation_key(col("severity_code")))
    return tickets.withColumns(
        {
            **{name: to_int_flag(severity == name) for name in SEVERITIES},
            "assignee": col("fk_user_assign").cast("string"),
            "entity": col("entity").cast("string"),
            "weekday": dayofweek("datec").cast("string"),
        }
    )
