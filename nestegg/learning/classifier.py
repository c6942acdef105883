"""Binary classifier shared by the cancellation and lapse models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from nestegg.operators.frames import create_literal_df

# Feature hashing keeps the model size fixed and tolerates invalid or unseen categories.
CATEGORY_HASH_BUCKETS = 256
REGULARIZATION = 0.01


class ClassifierMetrics(NamedTuple):
    """Evaluation metrics for a binary classifier. ROC AUC is None unless both classes are present."""

    examples: int
    positives: int
    area_under_roc: float | None


def fit_classifier(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a logistic regression for a boolean label. Numeric features must be non-null.

    One synthetic example per class acts as a prior, which keeps the coefficients finite when the
    training set is small, single-class or empty.
    """
    schema = {
        label_col: "double",
        **dict.fromkeys(numeric_cols, "double"),
        **dict.fromkeys(categorical_cols, "string"),
    }
    default_features = [*[0.0] * len(numeric_cols), *[None] * len(categorical_cols)]
    prior_df = create_literal_df(
        examples.sparkSession,
        schema,
        [(0.0, *default_features), (1.0, *default_features)],
    )
    train_df = examples.select(
        *(col(name).cast(dtype) for name, dtype in schema.items())
    ).union(prior_df)
    stages = [
        VectorAssembler(
            inputCols=[*numeric_cols, "hashed"] if categorical_cols else numeric_cols,
            outputCol="features",
        ),
        LogisticRegression(labelCol=label_col, regParam=REGULARIZATION, tol=1e-5),
    ]
    if categorical_cols:
        stages.insert(
            0,
            FeatureHasher(
                inputCols=categorical_cols,
                outputCol="hashed",
                numFeatures=CATEGORY_HASH_BUCKETS,
            ),
        )
    return Pipeline(stages=stages).fit(train_df)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> ClassifierMetrics:
    n_examples, n_positives = scored_df.agg(count("*"), count_if(label_col)).first()
    if n_positives in (0, n_examples):
        return ClassifierMetrics(n_examples, n_positives, None)
    evaluator = BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=probability_col
    )
    return ClassifierMetrics(
        n_examples,
        n_positives,
        evaluator.evaluate(
            scored_df.withColumn(label_col, col(label_col).cast("double"))
        ),
    )
