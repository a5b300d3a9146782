"""MLlib linear model helpers for DataFrames with a ``features`` array column."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L2_PENALTY = 1e-3


def soft_clip(value: Column, scale: float) -> Column:
    """Map a value to (-1, 1) with tanh, which is linear near zero and bounds outliers; null is 0."""
    return F.coalesce(F.tanh(value / scale), F.lit(0.0))


def _build_training_set(
    examples: DataFrame,
    label: Column,
    weight: Column,
    num_features: int,
    prior_labels: list[float],
) -> DataFrame:
    """Append two zero-feature examples as a weak prior, so that a model can be fit on any input."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_features),
        F.explode(F.lit(prior_labels)),
        F.lit(1.0),
    )
    training = examples.select(
        "features", label.cast("double"), weight.cast("double")
    ).union(prior)
    return _vectorize_features(training.toDF("features", "label", "weight"))


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def fit_classifier(
    examples: DataFrame,
    label: Column,
    num_features: int,
    model_path: str,
    weight: Column | None = None,
) -> None:
    """Fit and save a logistic regression model for a boolean label."""
    weight = F.lit(1.0) if weight is None else weight
    estimator = LogisticRegression(
        weightCol="weight", regParam=_L2_PENALTY, tol=1e-4, maxIter=50
    )
    model = estimator.fit(
        _build_training_set(examples, label, weight, num_features, [0.0, 1.0])
    )
    model.write().overwrite().save(model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability predicted by a saved classifier."""
    scored = LogisticRegressionModel.load(model_path).transform(_vectorize_features(df))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def fit_regression(
    examples: DataFrame, label: Column, num_features: int, model_path: str
) -> None:
    """Fit a least-squares regression for a zero-centred label in a single pass, and save it."""
    estimator = LinearRegression(regParam=_L2_PENALTY, solver="normal")
    model = estimator.fit(
        _build_training_set(examples, label, F.lit(1.0), num_features, [-1.0, 1.0])
    )
    model.write().overwrite().save(model_path)


def with_prediction(df: DataFrame, model_path: str) -> DataFrame:
    """Add the ``prediction`` column from a saved regression model."""
    return LinearRegressionModel.load(model_path).transform(_vectorize_features(df))
