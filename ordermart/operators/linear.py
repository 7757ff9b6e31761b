"""Fit linear models with Spark ML and score them as native column expressions."""

from collections.abc import Sequence
from itertools import islice

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_score(
    train_df: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    untrained: Column,
) -> Column:
    """Fit a model to `label` and return a column expression for its prediction or log-odds.

    `categorical_cols` must contain small integer indices. Categories unseen in training contribute
    zero. Returns `untrained` if `train_df` is empty.

    The expression is faster than the model's `transform`, which in Spark 4.1 also fails to
    serialize in any session that has used an `Observation`.
    """
    if train_df.isEmpty():
        return untrained
    ohe_cols = [f"{name}_flags" for name in categorical_cols]
    stages = [
        OneHotEncoder(
            inputCols=list(categorical_cols), outputCols=ohe_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=[*numeric_cols, *ohe_cols], outputCol="features"),
        estimator,
    ]
    encoder, _, model = Pipeline(stages=stages).fit(train_df).stages

    weights = iter(model.coefficients.toArray().tolist())
    terms = [F.col(name).cast("double") * next(weights) for name in numeric_cols]
    for name, size in zip(categorical_cols, encoder.categorySizes, strict=True):
        category_weights = F.lit(list(islice(weights, size)))
        terms.append(F.zeroifnull(F.get(category_weights, F.col(name).cast("int"))))
    return sum(terms, F.lit(model.intercept))
