"""Tests for the ML models on held-out data and on degenerate training sets."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelmart.ml import categories, forecast, segments, viral
from reelmart.ml.queries import FORECAST_FROM, TRAIN_BEFORE
from reelmart.sources.snapshot import Snapshot
from tests.building import channel, make_df, video
from tests.comparing import collect_sorted

MARCH = datetime(2026, 3, 1)
CENTROID_COLUMNS = ["centre_views", "centre_subscribers", "centre_videos"]
COUNT_COLUMNS = ["view_count", "subscriber_count", "video_count"]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, spark, test_data):
    return Snapshot(spark, str(test_data / request.param))


def test_category_classifier_beats_majority_class_baseline(sample, tmp_path):
    lookup = sample["video_categories"]
    result = categories.classify_categories(
        sample["raw_videos"], lookup, TRAIN_BEFORE, str(tmp_path)
    )
    videos = sample["raw_videos"].toPandas().set_index("video_id")
    is_labelled = videos["category_id"].isin(lookup.toPandas()["category_id"].dropna())
    is_train = is_labelled & (videos["published_at"] < TRAIN_BEFORE)
    predicted = result.predictions.toPandas().set_index("video_id")
    assert sorted(predicted.index) == sorted(videos.index[~is_train])
    assert sorted(predicted.index[predicted["split"] == "test"]) == sorted(
        videos.index[is_labelled & ~is_train]
    )
    assert predicted["confidence"].between(0, 1).all()
    assert (
        predicted["predicted_category_id"].isin(videos["category_id"][is_train]).all()
    )

    actual = videos["category_id"][is_labelled & ~is_train]
    accuracy = (predicted["predicted_category_id"][actual.index] == actual).mean()
    baseline = (actual == videos["category_id"][is_train].mode()[0]).mean()
    assert accuracy >= baseline + 0.25
    assert tuple(result.report.first()) == pytest.approx(
        (len(actual), accuracy, baseline)
    )

    features_df = sample["raw_videos"].select(
        "video_id", "title", "topic_categories", "duration_raw", "has_caption"
    )
    rescored = categories.predict(features_df, f"{tmp_path}/model").join(
        result.predictions, "video_id", "left_semi"
    )
    columns = ["video_id", "predicted_category_id", "confidence"]
    assert collect_sorted(rescored, *columns) == collect_sorted(
        result.predictions, *columns
    )


@pytest.mark.parametrize(
    "training, predicted",
    [([], (None, None)), ([video("a", published_at=MARCH)], ("10", 1.0))],
)
def test_category_classifier_handles_zero_or_one_training_video(
    spark, tmp_path, training, predicted
):
    held_out_rows = [
        video("b", published_at=None),
        video("c", category_id="010", title=None, published_at=MARCH),
    ]
    lines = [
        {"line_no": line_no, "category_id": category}
        for line_no, category in enumerate(["10", "10", None])
    ]
    videos = make_df(spark, "raw_videos", training + held_out_rows)
    lookup = make_df(spark, "video_categories", lines)
    result = categories.classify_categories(videos, lookup, TRAIN_BEFORE, str(tmp_path))
    expected = [("b", "test", *predicted), ("c", "unlabelled", *predicted)]
    assert collect_sorted(result.predictions.drop("category_id")) == expected


def test_category_classifier_handles_hundreds_of_classes(spark, tmp_path):
    names = [f"c{i}" for i in range(600)]
    times = {"old": MARCH, "new": TRAIN_BEFORE}
    rows = [
        video(age + name, category_id=name, title=name, published_at=times[age])
        for name in names
        for age in times
    ]
    lookup = make_df(
        spark, "video_categories", [{"category_id": name} for name in names]
    )
    result = categories.classify_categories(
        make_df(spark, "raw_videos", rows), lookup, TRAIN_BEFORE, str(tmp_path)
    )
    assert collect_sorted(result.report) == [(600, 1.0, 1 / 600)]


def test_scoring_shuffle_size_does_not_scale_with_category_count(
    foreign_spark, tmp_path
):
    rows = [
        video(str(i), category_id=str(i % 25), title="words that all share")
        for i in range(1000)
    ]
    videos = make_df(foreign_spark, "raw_videos", rows)
    sc = foreign_spark.sparkContext._jsc.sc()
    categories.train(videos, str(tmp_path))
    sc.setJobGroup("scoring", "", False)
    try:
        assert len(categories.predict(videos, str(tmp_path)).collect()) == len(rows)
    finally:
        sc.clearJobGroup()
    sc.listenerBus().waitUntilEmpty()
    tracker = foreign_spark.sparkContext.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("scoring")
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed = [stage for stage in stages if tracker.getStageInfo(stage)]
    assert (
        0
        < sum(
            sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in executed
        )
        < 2 * len(rows)
    )


@pytest.mark.usefixtures("small_blocks")
def test_scores_match_reference_naive_bayes_for_common_rare_and_unseen_tokens(
    foreign_spark, tmp_path
):
    rng = np.random.default_rng(5)
    names = [f"c{i}" for i in range(40)]
    titles = [{f"w{word}" for word in rng.zipf(1.3, 6)} for _ in range(400)]
    rows = [
        video(str(i), category_id=names[i % 40], title=" ".join(words))
        for i, words in enumerate(titles)
    ]
    categories.train(make_df(foreign_spark, "raw_videos", rows[:300]), str(tmp_path))
    predicted = categories.predict(
        make_df(foreign_spark, "raw_videos", rows[300:]), str(tmp_path)
    ).collect()
    assert sorted(int(row.video_id) for row in predicted) == list(range(300, 400))

    tokens = [words | {"no duration", "no caption"} for words in titles]

    def compute_score(terms, docs):
        total = (
            sum(map(len, docs)) + categories.SMOOTHING * categories.SMOOTHING_VOCAB_SIZE
        )
        return len(docs) * np.prod(
            [
                (sum(t in doc for doc in docs) + categories.SMOOTHING) / total
                for t in terms
            ]
        )

    for video_id, category, confidence in predicted:
        scores = {
            name: compute_score(tokens[int(video_id)], tokens[i:300:40])
            for i, name in enumerate(names)
        }
        assert scores[category] / max(scores.values()) == pytest.approx(1)
        assert confidence == pytest.approx(scores[category] / sum(scores.values()))


def test_auc_distinguishes_nearly_equal_probabilities(spark):
    scored = spark.createDataFrame(
        [(True, 0.5 + 1e-9), (False, 0.5), (True, 0.5)], ["is_viral", "probability"]
    )
    assert collect_sorted(viral.area_under_curve(scored)) == [(3, 2, 0.75)]


def test_viral_classifier_meets_auc_threshold_and_is_calibrated(sample, tmp_path):
    result = viral.classify_viral(
        sample["raw_videos"], sample["raw_channels"], TRAIN_BEFORE, str(tmp_path)
    )
    scored = result.predictions.toPandas()
    assert (
        len(scored)
        == (sample["raw_videos"].toPandas()["published_at"] >= TRAIN_BEFORE).sum()
    )
    assert scored["probability"].between(0, 1).all()

    labelled = scored.dropna().astype({"is_viral": bool})
    n_pos = labelled["is_viral"].sum()
    n_neg = (~labelled["is_viral"]).sum()
    auc = (
        labelled["probability"].rank()[labelled["is_viral"]].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.70
    assert labelled["probability"].mean() == pytest.approx(
        labelled["is_viral"].mean(), abs=0.08
    )
    assert tuple(result.report.first()) == pytest.approx(
        (len(labelled), n_pos, auc), abs=1e-12
    )

    without_counts = sample["raw_videos"].drop(
        *(name for name in sample["raw_videos"].columns if "count" in name)
    )
    saved_model_predictions = viral.predict(
        without_counts, sample["raw_channels"], f"{tmp_path}/model"
    )
    rescored = saved_model_predictions.join(result.predictions, "video_id", "left_semi")
    assert collect_sorted(rescored, "video_id", "probability") == collect_sorted(
        result.predictions, "video_id", "probability"
    )


@pytest.mark.parametrize("training_likes, about", [([], 0.5), ([5, 7], 0), ([1000], 1)])
def test_viral_classifier_handles_empty_or_single_class_training_set(
    spark, tmp_path, training_likes, about
):
    training = [
        video(str(likes), like_count=likes, published_at=MARCH)
        for likes in training_likes
    ]
    videos = make_df(
        spark,
        "raw_videos",
        [*training, video("new", channel_id=None, like_count=None, category_id=None)],
    )
    result = viral.classify_viral(
        videos, make_df(spark, "raw_channels", []), TRAIN_BEFORE, str(tmp_path)
    )
    assert collect_sorted(result.predictions) == [
        ("new", None, pytest.approx(about, abs=0.4))
    ]


def test_classifiers_return_valid_probabilities_on_messy_data(
    foreign_spark, messy_dir, tmp_path
):
    data = Snapshot(foreign_spark, messy_dir)
    category_result = categories.classify_categories(
        data["raw_videos"], data["video_categories"], TRAIN_BEFORE, f"{tmp_path}/a"
    )
    viral_result = viral.classify_viral(
        data["raw_videos"], data["raw_channels"], TRAIN_BEFORE, f"{tmp_path}/b"
    )
    assert category_result.predictions.toPandas()["confidence"].between(0, 1).all()
    assert viral_result.predictions.toPandas()["probability"].between(0, 1).all()


def segment_and_validate(channels):
    """Return the segmented channels after checking nearest-centroid assignment and segment order by subscribers."""
    valid_channels = (
        channels.toPandas()
        .dropna(subset=COUNT_COLUMNS)
        .query(" and ".join(f"{name} >= 0" for name in COUNT_COLUMNS))
    )
    result = segments.channel_segments(channels).toPandas()
    assert sorted(result["channel_id"]) == sorted(valid_channels["channel_id"])
    result = result.merge(valid_channels, on="channel_id")
    centroids = (
        result[["segment", *CENTROID_COLUMNS]].drop_duplicates().sort_values("segment")
    )
    assert centroids["segment"].tolist() == list(range(1, len(centroids) + 1))
    assert centroids["centre_subscribers"].is_monotonic_increasing
    points = np.log1p(result[COUNT_COLUMNS].to_numpy(float))
    result["distance"] = ((points - result[CENTROID_COLUMNS].to_numpy()) ** 2).sum(
        axis=1
    )
    min_distances = (
        ((points[:, None] - centroids[CENTROID_COLUMNS].to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert result["distance"].to_numpy() == pytest.approx(min_distances)
    return result


def test_segment_inertia_is_no_worse_than_subscriber_quartiles(sample):
    result = segment_and_validate(sample["raw_channels"]).sort_values(
        ["subscriber_count", "channel_id"]
    )
    quartiles = np.array_split(np.log1p(result[COUNT_COLUMNS].to_numpy(float)), 4)
    assert result["segment"].max() == 4
    assert result["distance"].sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )


@pytest.mark.parametrize(
    "views",
    [[7], [7] * 30, [1, 1, 1, 9, 9], [5] * 200 + [0, 90, 9000], [1, 2, 3, 4, None, -1]],
)
def test_segment_count_is_four_unless_fewer_distinct_points(spark, views):
    rows = [
        channel(f"UC{n}", view_count=count, subscriber_count=3, video_count=0)
        for n, count in enumerate(views)
    ]
    result = segment_and_validate(make_df(spark, "raw_channels", rows))
    assert result["segment"].max() == min(4, result["view_count"].nunique())


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(sample):
    videos = sample["raw_videos"]
    result = (
        forecast.upload_forecast(videos, FORECAST_FROM)
        .toPandas()
        .set_index(["category_id", "forecast_date"])
    )
    valid_videos = videos.toPandas().dropna(subset=["category_id", "published_at"])
    valid_videos["day"] = valid_videos["published_at"].dt.date
    counts = valid_videos.groupby(["category_id", "day"]).size()
    expected = {
        (category, FORECAST_FROM + timedelta(days_ahead)): [
            counts.get((category, FORECAST_FROM + timedelta(offset)), 0)
            for offset in (days_ahead, days_ahead % 7 - 7)
        ]
        for category in valid_videos["category_id"][
            valid_videos["day"] < FORECAST_FROM
        ].unique()
        for days_ahead in range(14)
    }
    assert (
        dict(
            zip(
                result.index,
                result[["actual_videos", "baseline_videos"]].to_numpy().tolist(),
            )
        )
        == expected
    )

    errors = (
        result[["forecast_videos", "baseline_videos"]]
        .sub(result["actual_videos"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_videos"] < errors["baseline_videos"]
    assert (result["forecast_videos"] >= 0).all()

    history_df = videos.where(F.to_date("published_at") < F.lit(FORECAST_FROM))
    from_history = (
        forecast.upload_forecast(history_df, FORECAST_FROM)
        .toPandas()
        .set_index(result.index.names)
    )
    pd.testing.assert_series_equal(
        from_history["forecast_videos"].sort_index(),
        result["forecast_videos"].sort_index(),
    )


def test_forecast_lookback_includes_tenth_week(spark, sample_dir):
    videos = Snapshot(spark, sample_dir)["raw_videos"]
    in_week_ten = F.datediff(F.lit(FORECAST_FROM), F.to_date("published_at")).between(
        64, 70
    )
    full, ablated = (
        forecast.upload_forecast(df, FORECAST_FROM)
        for df in (videos, videos.where(~in_week_ten))
    )
    assert full.agg(F.sum("forecast_videos")).first()[0] != pytest.approx(
        ablated.toPandas()["forecast_videos"].sum()
    )


def test_forecast_is_exact_for_pure_weekly_seasonality(spark, caplog):
    days = [datetime(2026, 1, 5) + timedelta(offset) for offset in range(112)]
    rows = [
        video(str(day), published_at=day, category_id=str(day.weekday() // 5))
        for day in days
    ]
    videos = make_df(
        spark,
        "raw_videos",
        [*rows, video("gone", category_id="old", published_at=datetime(2020, 1, 1))],
    )
    result = forecast.upload_forecast(videos, date(2026, 4, 13)).collect()
    assert len(result) == 3 * 14
    assert "by the baseline" in caplog.text
    assert all(row["forecast_videos"] == row["actual_videos"] for row in result)
