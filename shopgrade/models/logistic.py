"""Logistic regression models, stored as tables and applied as SQL expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from shopgrade.functions.expressions import aliased_columns, create_small_table

_REG_PARAM = 0.01
# Smoothing prior: the sample size at which a category's observed rate gets 50% weight.
_CATEGORY_PRIOR = 30


def category_lifts(examples: DataFrame, category_col: str, label_col: str) -> DataFrame:
    """Target-encode a column as lift over the overall rate, shrunk towards 0 for rare values.

    The result is a lookup table to join, so it scales to any cardinality. Unseen values count as 0.
    """
    overall_rate = examples.selectExpr(f"avg(int({label_col}))").first()[0] or 0.0
    lift = f"sum(int({label_col}) - {overall_rate!r}D) / (count(*) + {_CATEGORY_PRIOR})"
    return examples.groupBy(category_col).agg(
        *aliased_columns(**{f"{category_col}_lift": lift})
    )


def fit(examples: DataFrame, features: Mapping[str, str], label_col: str) -> DataFrame:
    """Fit a model and return a one-row table of ``intercept`` and ``coefficients``.

    Null features are treated as 0.
    """
    feature_exprs = ", ".join(_zero_fill(feature) for feature in features.values())
    training = examples.selectExpr(
        f"array({feature_exprs}) AS values", f"double({label_col}) AS label"
    )
    label_range = training.selectExpr("min(label)", "max(label)").first()
    intercept = 0.0
    coefficients = [0.0] * len(features)
    if tuple(label_range) == (0, 1):
        estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
        model = estimator.fit(
            training.withColumn("features", array_to_vector("values"))
        )
        intercept = model.intercept
        coefficients = model.coefficients.toArray().tolist()
    params = {
        "intercept": intercept,
        "coefficients": dict(zip(features, coefficients, strict=True)),
    }
    schema = "intercept double, coefficients map<string, double>"
    return create_small_table(examples.sparkSession, [params], schema)


def with_probability(
    df: DataFrame, features: Mapping[str, str], model: DataFrame
) -> DataFrame:
    """Add a stored model's predicted ``probability``, using only the features it was fit on."""
    params = model.first()
    terms = [
        f"{coef!r}D * {_zero_fill(features[name])}"
        for name, coef in params.coefficients.items()
    ]
    log_odds = " + ".join([f"{params.intercept!r}D", *terms])
    return df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS probability")


def quality(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the example count, observed and predicted rates, and ROC AUC.

    Probabilities are first rounded to four decimal places, so the curve has at most 10,001 points.
    """
    return (
        predictions.groupBy(*aliased_columns(level="round(probability, 4)"))
        .agg(
            *aliased_columns(
                yes=f"count_if({label_col})", no=f"count_if(NOT {label_col})"
            )
        )
        .selectExpr("*", "sum(no) OVER (ORDER BY level) - no / 2 AS outranked")
        .agg(
            *aliased_columns(
                examples="coalesce(sum(yes + no), 0)",
                observed_rate="try_divide(sum(yes), sum(yes + no))",
                predicted_rate="try_divide(sum(level * (yes + no)), sum(yes + no))",
                area_under_roc="try_divide(sum(yes * outranked), double(sum(yes)) * sum(no))",
            )
        )
    )


def _zero_fill(feature: str) -> str:
    return f"coalesce(double({feature}), 0D)"
