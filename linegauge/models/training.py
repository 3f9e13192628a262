"""Train, save and apply linear models with Spark ML.

String features are treated as categorical and numeric features are used as is. Feature hashing avoids
collecting a vocabulary, and null or unseen values contribute nothing to a prediction. Examples with identical
features are first aggregated into one weighted row, so the cost of a solver pass doesn't grow with the log.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.operators.rows import union_by_name
from linegauge.sources.scratch import checkpoint

_NUM_HASH_FEATURES = 1 << 15
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-5,
}


def _fit(
    estimator: LogisticRegression | LinearRegression,
    weighted_examples: DataFrame,
    features: Sequence[str],
    prior_labels: list[float],
    shrinkage: float,
    path: str,
) -> None:
    """Fit a model on ``weighted_examples`` and save it. With no examples, it predicts the mean prior label."""
    priors = weighted_examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(prior_labels)).alias("label"), F.lit(1e-3).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    vectors = checkpoint(
        hasher.transform(union_by_name([weighted_examples, priors])).select(
            "features", "label", "weight"
        )
    )
    estimator.setRegParam(shrinkage / vectors.agg(F.sum("weight")).first()[0])
    PipelineModel([hasher, estimator.fit(vectors)]).save(path)


def train_classifier(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    path: str,
    shrinkage: float,
) -> None:
    """Train a logistic regression on the 0/1 ``label`` and save it to ``path``, which must not exist.

    ``shrinkage`` is the precision of the prior on each coefficient (L2 regularisation). Its effect
    decreases as the number of examples grows.
    """
    weighted_examples = examples.groupBy(
        *features, label.cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    _fit(
        LogisticRegression(family="binomial", **_SOLVER_PARAMS),
        weighted_examples,
        features,
        [0.0, 1.0],
        shrinkage,
        path,
    )


def train_regressor(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    path: str,
    shrinkage: float,
) -> None:
    """Train a ridge regression on ``label`` and save it to ``path``, which must not exist."""
    weighted_examples = examples.groupBy(*features).agg(
        F.avg(label).alias("label"), F.count("*").alias("weight")
    )
    _fit(
        LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS),
        weighted_examples,
        features,
        [0.0],
        shrinkage,
        path,
    )


def with_prediction(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add ``output_col``: the saved classifier's probability of label 1, or the saved regressor's prediction."""
    scored = PipelineModel.load(path).transform(df)
    is_classifier = "probability" in scored.columns
    prediction = (
        vector_to_array(F.col("probability"))[1]
        if is_classifier
        else F.col("prediction")
    )
    return scored.select(*df.columns, prediction.alias(output_col))
