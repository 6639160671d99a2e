"""Predict quote win probability using logistic regression on won and lost quotes."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    signum,
)

from ledgerferry.functions.text import to_int_flag
from ledgerferry.marts.labels import QUOTE_LOST, QUOTE_WON, has_status
from ledgerferry.models.fitting import constant_model, fit_regression
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.scratch import materialize

NUMERIC_FEATURES = ["log_amount", "no_amount", "log_validity", "no_validity"]
CATEGORICAL_FEATURES = ["author", "entity", "client_type", "is_supplier"]
# L2 regularization strength, as an equivalent number of quotes. Limits overfitting to rare authors.
PRIOR_STRENGTH = 100


def fit(quotes: DataFrame, third_parties: DataFrame) -> PipelineModel:
    """Train the model on quotes that were won or lost."""
    closed_quotes = quotes.filter(has_status(QUOTE_WON + QUOTE_LOST))
    label = to_int_flag(has_status(QUOTE_WON)).alias("won")
    train_df = materialize(
        _describe(closed_quotes, third_parties).select(
            *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, label
        )
    )
    n_quotes, n_won = train_df.select(count("*"), count_if(col("won") == 1)).first()
    baseline = constant_model("win_probability", (n_won + 1) / (n_quotes + 2))
    if n_won in (0, n_quotes):
        return baseline
    estimator = GeneralizedLinearRegression(
        family="binomial",
        labelCol="won",
        predictionCol="win_probability",
        regParam=PRIOR_STRENGTH / n_quotes,
    )
    return (
        fit_regression(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, estimator)
        or baseline
    )


def score(
    model: PipelineModel, quotes: DataFrame, third_parties: DataFrame
) -> DataFrame:
    """Predict each quote's win probability. Quote status is not used as a feature."""
    return model.transform(_describe(quotes, third_parties)).selectExpr(
        "rowid AS propal_id", "total_ht AS montant_ht", "win_probability"
    )


def _describe(quotes: DataFrame, third_parties: DataFrame) -> DataFrame:
    """Add feature columns. Amount and validity are log-scaled to limit the effect of outliers."""
    amount = col("total_ht").cast("double")
    validity_days = datediff(
        col("fin_validite").cast("date"), col("datep").cast("date")
    )
    clients = third_parties.selectExpr("rowid AS fk_soc", "client", "fournisseur")
    return join_lookup(
        quotes, clients, "fk_soc", "left", spread_by="rowid"
    ).withColumns(
        {
            "log_amount": _signed_log(amount),
            "no_amount": to_int_flag(amount.isNull()),
            "log_validity": _signed_log(validity_days),
            "no_validity": to_int_flag(validity_days.isNull()),
            "author": col("fk_user_author").cast("string"),
            "entity": col("entity").cast("string"),
            "client_type": col("client").cast("string"),
            "is_supplier": col("fournisseur") == 1,
        }
    )


def _signed_log(value: Column) -> Column:
    return coalesce(signum(value) * log1p(F.abs(value)), lit(0.0))
