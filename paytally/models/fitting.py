"""MLlib training and scoring, with a fallback for empty or single-label training data."""

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paytally.session import materialize


def fit_and_predict(
    estimator: Estimator,
    featurizer: Transformer,
    train_df: DataFrame,
    scoring_df: DataFrame,
    penalty: float,
    default: float,
) -> DataFrame:
    """Fit on ``train_df`` and return ``scoring_df`` with a ``predicted`` column.

    ``train_df`` needs ``label`` and ``weight`` columns. A classifier predicts the probability of
    label 1. If all labels are equal, predict that label; if there are no rows, predict ``default``.

    Args:
        penalty: L2 regularization strength, divided by the total weight so it decays as data grows.
    """
    prepared = materialize(
        featurizer.transform(train_df).select("features", "label", "weight")
    )
    total_weight, min_label, max_label = prepared.selectExpr(
        "sum(weight)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn(
            "predicted", lit(float(min_label if total_weight else default))
        )
    model = (
        estimator.copy()
        .setWeightCol("weight")
        .setRegParam(penalty / total_weight)
        .fit(prepared)
    )

    is_classifier = isinstance(estimator, LogisticRegression)
    prediction = (
        vector_to_array("probability")[1] if is_classifier else col("prediction")
    )
    scored = model.transform(featurizer.transform(scoring_df))
    return scored.select(*scoring_df.columns, prediction.alias("predicted"))
