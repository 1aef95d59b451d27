"""Train a binary classifier on a subset of accounts, save it, and score all accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from fallow.session import create_local_dataframe, materialize_with_metrics, union_all
from fallow.sources.run_folder import RunFolder

MODEL = "model"
HOLDOUT_MODULUS = 5

# Feature hashing keeps the model size fixed regardless of the number of buckets or groups.
_NUM_HASH_FEATURES = 2**13
# Variance of the zero-mean Gaussian prior on each coefficient (L2 regularization).
_PRIOR_VARIANCE = 0.5
# Each iteration is a pass over the training data. More iterations do not improve the ranking.
_ITERATIONS = 25
_EXAMPLES_PER_TASK = 50_000
_SCORE_DIGITS = 6


def train_and_score(
    run: RunFolder, examples: DataFrame, key_columns: Sequence[str], label_column: str
) -> DataFrame:
    """Fit a logistic regression on a boolean ``label_column``, and add ``held_out`` and ``score``.

    All other non-key columns are features, either categorical or numeric at roughly unit scale.
    One in five accounts, selected by ``user_id``, is held out for evaluation. Scores are computed
    with the saved copy of the model.
    """
    feature_columns = [
        name for name in examples.columns if name not in (*key_columns, label_column)
    ]
    examples, metrics = materialize_with_metrics(
        examples.withColumn("held_out", col("user_id") % HOLDOUT_MODULUS == 0),
        training=count_if(~col("held_out")),
    )

    def train_and_save(path: str) -> None:
        train_df = examples.filter("NOT held_out").withColumn(
            "label", col(label_column).cast("double")
        )
        _fit(
            train_df.select("label", *feature_columns),
            feature_columns,
            metrics["training"],
        ).save(path)

    predictions = PipelineModel.load(run.produce(MODEL, train_and_save)).transform(
        examples
    )
    # Round off floating-point noise, which varies with the order in which task results are summed.
    score = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS).alias(
        "score"
    )
    run.mark_complete()
    return predictions.select(*key_columns, label_column, "held_out", score)


def _fit(
    train_df: DataFrame, feature_columns: list[str], num_rows: int
) -> PipelineModel:
    # One low-weight row per class keeps the intercept finite if the data is single-class or empty.
    spark = train_df.sparkSession
    pseudo_examples = create_local_dataframe(
        spark, [(0, 1e-3), (1, 1e-3)], "label double, weight double"
    )
    weighted = union_all([train_df.withColumn("weight", lit(1.0)), pseudo_examples])
    num_partitions = 1 + num_rows // _EXAMPLES_PER_TASK
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_PRIOR_VARIANCE * max(num_rows, 1)),
        standardization=False,
        maxIter=_ITERATIONS,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted.coalesce(num_partitions))
