"""Logistic regression pipeline shared by the binary classification models."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.folders import add_marker, list_markers
from tallyhouse.sources.workspace import eager_checkpoint


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col`` and save a new version in ``model_dir``.

    String features are categorical and numeric features are continuous. Feature hashing avoids
    building a vocabulary and tolerates null or unseen values. Identical examples are aggregated
    into one weighted row; round numeric features to keep the row count low.
    """
    # Add one example per class with null features. This acts as a prior and keeps the fit defined
    # when a class is missing or the training set is empty.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias(label_col)
    )
    # Sort the rows to fix the summation order and make the fit reproducible.
    weighted_examples = (
        examples.select(*feature_cols, label_col)
        .unionByName(prior, allowMissingColumns=True)
        .groupBy(*feature_cols, F.col(label_col).cast("double").alias("_label"))
        .agg(F.count("*").alias("_weight"))
        .sortWithinPartitions(*feature_cols, "_label")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_features", numFeatures=2**14
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        probabilityCol="_chances",
        regParam=1e-3,
        tol=1e-4,
    )
    spark = examples.sparkSession
    version = (
        f"{len(list_markers(spark, model_dir, 'versions')) + 1:08d}_{uuid.uuid4().hex}"
    )
    Pipeline(stages=[hasher, regression]).fit(eager_checkpoint(weighted_examples)).save(
        f"{model_dir}/{version}"
    )
    add_marker(spark, model_dir, "versions", version)
    # A freshly fitted model references the session in its training summary, and Spark 4.1 cannot
    # serialise it once that session has used an Observation. The reloaded model has no summary.
    return PipelineModel.load(f"{model_dir}/{version}")


def load_classifier(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest fully saved model version."""
    if not (versions := list_markers(spark, model_dir, "versions")):
        raise FileNotFoundError(f"No model has been stored in {model_dir}")
    return PipelineModel.load(f"{model_dir}/{max(versions)}")


def predict_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    probability = vector_to_array(F.col("_chances"))[1]
    return model.transform(df).select(*df.columns, probability.alias("probability"))
