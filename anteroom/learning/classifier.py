"""Logistic regression over token sets, with a time-based train/test split."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.functions.times import timestamp_ntz_literal
from anteroom.scale.lineage import checkpoint_rows, new_scratch_path, scratch_scope
from anteroom.sources.outputs import Output, Run

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 2**16
# Spark requires an iteration limit. Use the maximum allowed so that training stops only on convergence.
_NO_LIMIT = 2**31 - 1
# Curvature of the loss at a typical example, p * (1 - p). Affects only the convergence rate.
_CURVATURE = 0.1
# Feature value of the scaling row. The row's effect on the coefficients is roughly the inverse of this value.
_SCALING_ROW_VALUE = 1e12


def with_split(examples: DataFrame, time_column: str, cutoff: datetime) -> DataFrame:
    """Add ``split``: ``unlabelled`` if ``label`` is null, ``train`` before the cutoff, and ``test`` otherwise."""
    time_split = F.when(
        F.col(time_column) < timestamp_ntz_literal(cutoff), "train"
    ).otherwise("test")
    return examples.withColumn(
        "split", F.when(F.expr("label IS NULL"), "unlabelled").otherwise(time_split)
    )


def train_and_score(
    examples: DataFrame,
    folder: str | None,
    penalties: Sequence[float] = (0.1, 0.01, 0.001),
) -> Run:
    """Fit a model on the train split and publish the results. Rows need ``tokens`` and a boolean ``label``.

    The regularization strength is selected from ``penalties`` by 75/25 holdout validation on the train split.
    The run contains the ``model``, ``scores`` for all rows and ``quality`` metrics for the test split.
    """
    train = checkpoint_rows(
        examples.filter("split = 'train'").select("tokens", "label")
    )
    model = _fit(
        train, min(penalties, key=lambda penalty: _validation_error(train, penalty))
    )
    with Output(examples.sparkSession, folder).new_run() as run:
        model.save(f"{run.folder}/model")
        run.write(scores=score_with_stored_model(examples, run))
        run.write(quality=_compute_metrics(run.read("scores").filter("split = 'test'")))
    return run


def score_with_stored_model(examples: DataFrame, run: Run) -> DataFrame:
    """Score rows with the run's saved model, replacing ``tokens`` with the positive-class ``probability``."""
    return _score_examples(examples, f"{run.folder}/model")


def _score_examples(examples: DataFrame, model_path: str) -> DataFrame:
    """Score with a model loaded from disk. A newly fitted model holds its session, which is not serializable."""
    model = LogisticRegressionModel.load(model_path)
    passthrough_columns = [column for column in examples.columns if column != "tokens"]
    scored = model.transform(_hash_features(examples, model.numFeatures))
    return scored.select(
        *passthrough_columns,
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def _validation_error(train: DataFrame, penalty: float) -> float:
    is_holdout = F.expr("pmod(xxhash64(tokens), 4) = 0")
    with scratch_scope(train.sparkSession):
        model_path = new_scratch_path(train.sparkSession)
        _fit(train.filter(~is_holdout), penalty).save(model_path)
        scored = _score_examples(train.filter(is_holdout), model_path)
        return scored.selectExpr(
            "coalesce(avg(pow(probability - double(label), 2)), 0)"
        ).first()[0]


def _fit(train: DataFrame, penalty: float) -> LogisticRegressionModel:
    # Add one empty example per class so that the fit is defined even if the data is empty or missing a class.
    empty_examples = train.sparkSession.range(2, numPartitions=1).selectExpr(
        "array() AS tokens", "double(id) AS target"
    )
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=penalty,
        maxIter=_NO_LIMIT,
        tol=1e-4,
        standardization=False,
        rawPredictionCol="",
        predictionCol="",
    )
    training_rows = train.selectExpr("tokens", "double(label) AS target").unionByName(
        empty_examples
    )
    examples = _hash_features(training_rows, _NUM_FEATURES).selectExpr(
        "features", "target", "1D AS weight"
    )
    scaling_row = _build_scaling_row(
        train.sparkSession, (train.count() + 2) * penalty / _CURVATURE
    )
    return regression.fit(checkpoint_rows(examples.unionByName(scaling_row)))


def _build_scaling_row(spark: SparkSession, sum_of_squares: float) -> DataFrame:
    """Build an example of negligible weight that adds ``sum_of_squares`` to every feature's weighted sum of squares.

    Spark's optimizer always scales features by their standard deviations, which makes the penalty steeper for rarer
    tokens. Larger datasets then need more iterations, each of which sends a gradient to the driver. A variance floor
    that matches the penalty makes rare and common tokens converge at the same rate without shifting the optimum.
    """
    return spark.range(1, numPartitions=1).select(
        array_to_vector(
            F.expr(f"array_repeat({_SCALING_ROW_VALUE}D, int(id) + {_NUM_FEATURES})")
        ).alias("features"),
        F.lit(0.0).alias("target"),
        F.lit(sum_of_squares / _SCALING_ROW_VALUE**2).alias("weight"),
    )


def _hash_features(examples: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    ).transform(examples)


def _compute_metrics(test: DataFrame) -> DataFrame:
    predictions = test.selectExpr("probability", "double(label) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        predictions
    )
    return predictions.selectExpr(
        "count(*) AS test_rows",
        "count_if(label = 1) AS positives",
        f"IF(min(label) < max(label), double('{auc}'), NULL) AS area_under_roc",
        "avg(pow(probability - label, 2)) AS mean_squared_error",
    )
