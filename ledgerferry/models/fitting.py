"""Shared model utilities: feature hashing, a constant fallback model and versioned persistence."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerferry.sources.store import StoredTable, open_store

HASHED_FEATURES = 512


def fit_regression(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    estimator: Estimator,
) -> PipelineModel | None:
    """Fit a regression pipeline on the given columns, or return None if all features are constant.

    Categorical columns are hashed, which bounds model size and handles unseen values without a
    vocabulary. Zero-variance features are dropped because they make the solution non-unique.
    """
    stages = [
        FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="hashed",
            numFeatures=HASHED_FEATURES,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "hashed"], outputCol="assembled"),
        VarianceThresholdSelector(featuresCol="assembled", outputCol="features"),
    ]
    preprocessor = Pipeline(stages=stages).fit(train_df)
    if not preprocessor.stages[-1].selectedFeatures:
        return None
    return PipelineModel(
        [*preprocessor.stages, estimator.fit(preprocessor.transform(train_df))]
    )


def constant_model(column: str, value: float) -> PipelineModel:
    """Build a fallback model that predicts a constant and can be saved and used like any other."""
    statement = f"SELECT *, CAST({value} AS double) AS {column} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def save_model(
    spark: SparkSession, model: PipelineModel, target: str | None, name: str
) -> None:
    """Save the model as the current version of `name`."""
    store = open_store(spark, target, name)
    model_path = store.fresh_folder(name)
    model.write().session(spark).save(model_path)
    # Commit the model as an empty-schema table so table expiry and purge listing also apply to it.
    store.commit({name: StoredTable(StructType().json(), [model_path])})


def load_model(spark: SparkSession, target: str, name: str) -> PipelineModel:
    [model_path] = open_store(spark, target, name).current().table(name).folders
    return PipelineModel.read().session(spark).load(model_path)
