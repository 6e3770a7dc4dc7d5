"""Logistic regression on a small set of numeric features."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log

from matinee.runtime import cached

# L2 regularization strength, expressed in rows. It only matters for small training sets.
_PRIOR_ROWS = 1.0


def logit(probability: Column) -> Column:
    """Convert a probability to log odds."""
    return log(probability / (1 - probability))


def fit_probability(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a model of the boolean ``label`` and return its probability as an expression over ``features``.

    Iteratively reweighted least squares needs about five passes over the data. Falls back to the
    Laplace-smoothed positive rate if either class is missing or all features are constant.
    """
    with cached(
        examples.select(*features, col(label).cast("double").alias("label"))
    ) as df:
        variation_checks = (F.min(name) < F.max(name) for name in features)
        count, positives, *has_variation = df.agg(
            F.count("*"), count_if(col("label") == 1), *variation_checks
        ).first()
        input_columns = [
            name for name, varies in zip(features, has_variation, strict=True) if varies
        ]
        if positives in (0, count) or not input_columns:
            return lit((positives + 1) / (count + 2))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_PRIOR_ROWS / count, tol=1e-4
        )
        model = regression.fit(
            VectorAssembler(inputCols=input_columns, outputCol="features").transform(df)
        )
    terms = (
        float(weight) * col(name)
        for name, weight in zip(input_columns, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
