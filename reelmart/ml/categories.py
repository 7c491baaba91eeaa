"""Predict categories from titles, topics and durations, to impute missing labels and validate recent ones.

Uses naive Bayes on hashed tokens. Training is a single aggregation. The model is a sparse table with one weight per
observed (token, category) pair, and scoring joins against it, so the number of categories is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import timestamp_literal
from reelmart.ml.features import content_tokens
from reelmart.ml.results import ClassificationResult, save_results
from reelmart.operators.lookups import join_narrow_lookup, join_wide_lookup
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.commits import current_folder, publish_folder

# Additive smoothing: the assumed vocabulary size and the pseudocount per token and category.
SMOOTHING_VOCAB_SIZE = 2**15
SMOOTHING = 0.1
# Number of categories whose weights are packed into one row and summed element-wise.
CATEGORIES_PER_BLOCK = 32

# Sentinel token added to every video, so its counts give the number of videos per category.
_PRIOR_TOKEN = -1
# Logarithms are stored as fixed-point integers at this scale, so sums do not depend on summation order.
_FIXED_POINT_SCALE = 2**30
_MODEL_SCHEMA = (
    "token long, weights array<struct<category: string, weight: long, per_token: long>>"
)


def train(labelled_videos: DataFrame, model_location: str) -> str | None:
    """Train on `category_id`, publish the model as the current version and return the majority category.

    A category's score starts at its prior plus `per_token` for each of the video's tokens, treating them all as
    unseen. Each token observed with that category in training then adds its `weight`.
    """
    spark = labelled_videos.sparkSession
    count = F.col("count")
    is_prior = F.col("token") == _PRIOR_TOKEN
    with scratch_scope(spark):
        exploded = labelled_videos.select(
            F.col("category_id").alias("category"),
            F.explode(_hashed_tokens()).alias("token"),
        )
        counts = materialize(exploded.groupBy("category", "token").count())
        n_videos = F.sum(F.when(is_prior, count))
        n_tokens = F.sum(F.when(~is_prior, count))
        category_totals = counts.groupBy("category").agg(
            n_videos.alias("videos"), n_tokens.alias("tokens")
        )
        unseen_log_prob = _fixed_point_log(
            SMOOTHING / (F.col("tokens") + SMOOTHING * SMOOTHING_VOCAB_SIZE)
        )
        priors = category_totals.select(
            F.lit(_PRIOR_TOKEN),
            "category",
            _fixed_point_log(F.col("videos")),
            unseen_log_prob,
        )
        token_weights = counts.filter(~is_prior).select(
            "token", "category", _fixed_point_log(1 + count / SMOOTHING), F.lit(0)
        )
        entries = priors.union(token_weights).toDF(
            "token", "category", "weight", "per_token"
        )
        model = entries.groupBy("token").agg(
            F.collect_list(F.struct(*entries.columns[1:])).alias("weights")
        )
        publish_folder(spark, model_location, model.write.parquet)
        return category_totals.select(
            F.min_by("category", F.struct(-F.col("videos"), "category"))
        ).first()[0]


def predict(
    videos: DataFrame, model_location: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply the saved model, returning `video_id`, the `keep` columns, `predicted_category_id` and `confidence`.

    Prediction and confidence are null if the training set was empty. A video's own category is never used as a feature.
    """
    spark = videos.sparkSession
    video_cols = ["video_id", *keep]
    model = spark.read.schema(_MODEL_SCHEMA).parquet(
        current_folder(spark, model_location)
    )
    tokenized = materialize(
        videos.select(*video_cols, _hashed_tokens().alias("tokens"))
    )
    exploded = tokenized.select(
        *video_cols,
        (F.size("tokens") - 1).alias("size"),
        F.explode("tokens").alias("token"),
    )
    priors = model.filter(F.col("token") == _PRIOR_TOKEN).select(
        F.posexplode(F.sort_array("weights"))
    )
    category_index = materialize(
        priors.select("col.category", "col.per_token", *_block_and_slot(F.col("pos")))
    )
    n_blocks = max(1, math.ceil(category_index.count() / CATEGORIES_PER_BLOCK))

    token_weights = join_wide_lookup(
        exploded,
        _group_weights_by_block(model, category_index),
        "token",
        "video_id",
        rows_per_key=n_blocks,
    )
    scored = _score_blocks(
        token_weights.fillna({"block": 0}), category_index, video_cols
    )
    if n_blocks > 1:
        all_scores = F.flatten(F.collect_list("scores")).alias("scores")
        scored = scored.groupBy(*video_cols).agg(
            F.max("best").alias("best"), all_scores
        )
    scores = F.sort_array("scores")
    sum_exp = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best.score"))
    )
    predicted = F.col("best.category").alias("predicted_category_id")
    return scored.select(
        *video_cols, predicted, F.try_divide(F.lit(1.0), sum_exp).alias("confidence")
    )


def classify_categories(
    videos: DataFrame, lookup: DataFrame, train_before: datetime, location: str
) -> ClassificationResult:
    """Train on videos with a known category published before `train_before`, and predict categories for the rest.

    `split` is "test" for videos with a known category and "unlabelled" otherwise. The report compares test accuracy
    with a baseline that always predicts the majority training class. The model and results are saved under `location`.
    """
    known_categories = lookup.select(
        "category_id", F.lit(True).alias("labelled")
    ).distinct()
    joined = videos.join(known_categories, "category_id", "left")
    is_train = (
        F.col("labelled") & (F.col("published_at") < timestamp_literal(train_before))
    ).eqNullSafe(True)
    majority_category = train(joined.filter(is_train), f"{location}/model")

    to_score = joined.filter(~is_train).withColumn(
        "split", F.when(F.col("labelled"), "test").otherwise("unlabelled")
    )
    with scratch_scope(videos.sparkSession):
        scored = predict(to_score, f"{location}/model", keep=["split", "category_id"])
        predictions = scored.select(
            "video_id", "split", "predicted_category_id", "confidence", "category_id"
        )
        return save_results(
            predictions,
            lambda saved: _evaluate_accuracy(saved, majority_category),
            location,
        )


def _block_and_slot(index: Column) -> tuple[Column, Column]:
    return F.floor(index / CATEGORIES_PER_BLOCK).alias("block"), (
        index % CATEGORIES_PER_BLOCK
    ).alias("slot")


def _group_weights_by_block(model: DataFrame, category_index: DataFrame) -> DataFrame:
    """Build a dense `weights` array, indexed by slot, for each observed pair of `token` and category `block`."""
    entries = model.select("token", F.inline("weights"))
    indexed = join_narrow_lookup(
        entries, category_index.drop("per_token"), "category", row_id="token"
    )
    weights = [
        F.sum(F.when(F.col("slot") == slot, F.col("weight")).otherwise(0))
        for slot in range(CATEGORIES_PER_BLOCK)
    ]
    return materialize(
        indexed.groupBy("token", "block").agg(F.array(*weights).alias("weights"))
    )


def _score_blocks(
    token_weights: DataFrame, category_index: DataFrame, video_cols: Sequence[str]
) -> DataFrame:
    """Compute the category `scores` and the `best` (score, category) pair for each video and block."""
    sums = F.array(
        *(F.sum(F.col("weights")[slot]) for slot in range(CATEGORIES_PER_BLOCK))
    ).alias("sums")
    n_tokens = F.sum(F.when(F.col("token") == _PRIOR_TOKEN, F.col("size"))).alias(
        "size"
    )
    members = category_index.groupBy("block").agg(
        F.collect_list(F.struct("slot", "category", "per_token")).alias("members")
    )

    def score_category(member: Column) -> Column:
        fixed_point_score = (
            F.col("sums")[member["slot"]] + F.col("size") * member["per_token"]
        )
        return F.struct(
            (fixed_point_score / _FIXED_POINT_SCALE).alias("score"),
            member["category"].alias("category"),
        )

    # Safe to broadcast: all blocks combined are only as large as the model's single row of priors.
    totals = (
        token_weights.groupBy(*video_cols, "block")
        .agg(sums, n_tokens)
        .join(F.broadcast(members), "block", "left")
    )
    scored = totals.select(
        *video_cols, F.transform("members", score_category).alias("scored")
    )
    return scored.select(
        *video_cols,
        F.array_max("scored").alias("best"),
        F.col("scored.score").alias("scores"),
    )


def _hashed_tokens() -> Column:
    return F.array_union(
        F.transform(content_tokens(), lambda token: F.xxhash64(token)),
        F.lit([_PRIOR_TOKEN]),
    )


def _fixed_point_log(value: Column) -> Column:
    return F.floor(F.log(value) * _FIXED_POINT_SCALE)


def _evaluate_accuracy(
    predictions: DataFrame, majority_category: str | None
) -> DataFrame:
    actual = F.col("category_id")
    return predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_videos"),
        F.avg((actual == F.col("predicted_category_id")).cast("int")).alias("accuracy"),
        F.avg((actual == F.lit(majority_category)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
