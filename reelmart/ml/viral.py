"""Predict whether a video reaches the viral tier from its metadata and channel size."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.metrics import VIRAL_LIKE_THRESHOLD, ratio
from reelmart.functions.times import timestamp_literal
from reelmart.ml.features import duration_bucket
from reelmart.ml.results import ClassificationResult, save_results
from reelmart.operators.lookups import join_salted_lookup
from reelmart.operators.sequences import Timeline
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.commits import current_folder, publish_folder

NUM_HASHED_FEATURES = 2**12
CHANNEL_SIZE_COLUMNS = ("subscriber_count", "view_count", "video_count")
SIZE_BUCKETS_PER_DOUBLING = 2
# Fallback prediction for every video when the training set is empty.
DEFAULT_PROBABILITY = 0.5

_FEATURE_COLUMNS = [
    "category_id",
    "has_caption",
    "duration_class",
    *(
        f"{prefix}_{name}"
        for name in CHANNEL_SIZE_COLUMNS
        for prefix in ("log", "lacks")
    ),
]


def is_viral() -> Column:
    """Return whether a video has reached the viral tier, or null if like_count is null."""
    return F.col("like_count") >= VIRAL_LIKE_THRESHOLD


def train(examples: DataFrame, model_location: str) -> None:
    """Fit a logistic regression on `with_features` output with non-null likes and publish it as the current model.

    All features are discrete, so videos are first counted by features and label. Training then iterates over those
    weighted rows, whose number barely grows once the dataset is large.
    """
    spark = examples.sparkSession
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.001, maxIter=50, tol=1e-4
    )
    with scratch_scope(spark):
        counts = examples.groupBy(
            *_FEATURE_COLUMNS, is_viral().cast("double").alias("label")
        ).count()
        model = estimator.fit(materialize(_hash_features(counts)))
    publish_folder(spark, model_location, model.save)


def predict(videos: DataFrame, channels: DataFrame, model_location: str) -> DataFrame:
    """Add the saved model's `probability` of going viral. A video's own engagement counts are not used as features."""
    return _score_examples(with_features(videos, channels), model_location).select(
        *videos.columns, "probability"
    )


def classify_viral(
    videos: DataFrame, channels: DataFrame, train_before: datetime, location: str
) -> ClassificationResult:
    """Train on videos published before `train_before`, score the later ones and save all outputs under `location`."""
    is_train = (F.col("published_at") < timestamp_literal(train_before)).alias(
        "is_earlier"
    )
    with scratch_scope(videos.sparkSession):
        examples = materialize(
            with_features(videos, channels).select(
                "video_id", "like_count", is_train, *_FEATURE_COLUMNS
            )
        )
        train_df = examples.filter("is_earlier").dropna(subset="like_count")
        test_df = examples.filter("NOT is_earlier")
        if train_df.isEmpty():
            scored_df = test_df.withColumn("probability", F.lit(DEFAULT_PROBABILITY))
        else:
            train(train_df, f"{location}/model")
            scored_df = _score_examples(test_df, f"{location}/model")
        predictions = scored_df.select(
            "video_id", is_viral().alias("is_viral"), "probability"
        )
        return save_results(predictions, area_under_curve, location)


def area_under_curve(predictions: DataFrame) -> DataFrame:
    """Return one row with the video count, viral video count and ROC AUC of the labeled predictions.

    The AUC is exact: the fraction of (viral, non-viral) pairs that are ranked correctly, with ties counting as half.
    """
    positives = F.col("viral")
    negatives = F.col("others")
    counts_by_score = predictions.groupBy("probability").agg(
        F.count_if("is_viral").alias("viral"),
        F.count_if(~F.col("is_viral")).alias("others"),
    )
    ranked_df = (
        Timeline.of(counts_by_score, [], ["probability"])
        .with_sum_before("lower", negatives)
        .rows
    )
    curve_df = ranked_df.withColumn("outranked", F.col("lower") + negatives / 2)
    return curve_df.agg(
        F.zeroifnull(F.sum(positives + negatives)).alias("videos"),
        F.zeroifnull(F.sum(positives)).alias("viral_videos"),
        ratio(
            F.sum(positives * F.col("outranked")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("area_under_curve"),
    )


def with_features(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the model features: duration bucket, log-bucketed channel sizes and zero-or-missing indicators."""
    features = {"duration_class": duration_bucket().cast("string")}
    for name in CHANNEL_SIZE_COLUMNS:
        count = F.greatest(F.col("channel")[name], F.lit(0))
        features[f"log_{name}"] = F.rint(
            F.log2(count + 1.0) * SIZE_BUCKETS_PER_DOUBLING
        )
        features[f"lacks_{name}"] = (count == 0).cast("double")
    channel_sizes = channels.select(
        "channel_id", F.struct(*CHANNEL_SIZE_COLUMNS).alias("channel")
    )
    return join_salted_lookup(
        videos, channel_sizes, "channel_id", row_id="video_id"
    ).withColumns(features)


def _score_examples(examples: DataFrame, model_location: str) -> DataFrame:
    model = LogisticRegressionModel.load(
        current_folder(examples.sparkSession, model_location)
    )
    return model.transform(_hash_features(examples)).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    ).transform(df)
