"""Linear and logistic models on a few numeric features.

MLlib fits them, and they come back as column expressions, which score rows inside compiled code.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A light penalty keeps a model finite when its few examples can be told apart perfectly.
_REG_PARAM = 1e-3

# A coefficient's later digits depend on the order in which tasks finish, so they are dropped.
_DECIMALS = 6


def fit_logistic_regression(examples: DataFrame, features: Sequence[str]) -> Column:
    """The probability that a row's ``label`` is 1 and not 0. Without examples it is one half."""
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=_REG_PARAM, family="binomial"), examples, features
    )
    return 1 / (1 + F.exp(-log_odds))


def fit_linear_regression(examples: DataFrame, features: Sequence[str]) -> Column:
    """The expected ``label`` of a row. Without examples it is 0."""
    return _fit_linear_predictor(
        LinearRegression(regParam=_REG_PARAM, solver="normal"), examples, features
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> Column:
    if examples.isEmpty():
        return F.lit(0.0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples.select(*features, "label")))
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (F.col(name) * weight for name, weight in zip(features, weights))
    return sum(terms, F.lit(round(model.intercept, _DECIMALS)))
