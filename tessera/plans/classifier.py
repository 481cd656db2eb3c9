"""Predict a missing artwork type from title, medium, classification and department.

Words of each field are tagged with the field name, hashed into a sparse
vector and fed to a multinomial naive Bayes model: one distributed pass to
train, no vocabulary collected to the driver. Artworks with a known type train
the model; artworks without one get a prediction and its probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_FIELDS = ("title", "medium_display", "classification_title", "department_title")
LABEL = "artwork_type_title"


def field_tokens(fields: tuple[str, ...] = FEATURE_FIELDS) -> Column:
    """Lower-cased words of each field, tagged with the field name (medium_display:oil)."""

    def tagged(name: str) -> Column:
        words = F.filter(F.split(F.lower(F.coalesce(F.col(name), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
        tag = F.lit(name + ":")
        return F.transform(words, lambda w: F.concat(tag, w))

    return F.flatten(F.array(*[tagged(name) for name in fields]))


def with_tokens(silver: DataFrame) -> DataFrame:
    return silver.withColumn("tokens", field_tokens())


def train(labelled: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0) -> PipelineModel:
    """Fit the type model on rows with a known type."""
    indexer = StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="skip")
    stages = [
        indexer,
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(with_tokens(labelled))


def _labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with predicted_type and confidence (the predicted class probability)."""
    # without the label's indexer, which drops rows that have no type
    scored = PipelineModel(model.stages[1:]).transform(with_tokens(rows))
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=_labels(model)).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def predict_missing_types(silver: DataFrame) -> DataFrame:
    """Train on artworks with a type and predict it for those without one."""
    model = train(silver.where(F.col(LABEL).isNotNull()))
    missing = silver.where(F.col(LABEL).isNull())
    return predict(model, missing).select("id", *FEATURE_FIELDS, "predicted_type", "confidence")


def held_out_accuracy(silver: DataFrame, holdout_buckets: int = 5) -> tuple[float, float]:
    """Accuracy on artworks held out by id hash, and the accuracy of always guessing the commonest type."""
    known = silver.where(F.col(LABEL).isNotNull()).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(holdout_buckets)))
    training, testing = known.where("bucket <> 0"), known.where("bucket = 0")
    model = train(training)
    scored = model.transform(with_tokens(testing))
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    commonest = training.groupBy(LABEL).count().orderBy(F.desc("count"), LABEL).first()[LABEL]
    baseline = testing.select(F.avg((F.col(LABEL) == commonest).cast("double"))).first()[0]
    return accuracy, baseline
