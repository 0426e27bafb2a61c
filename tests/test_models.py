"""Tests for model accuracy on held-out sample data and for data leakage."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from playledger import crosscheck
from playledger.functions.times import epoch_ms
from playledger.models import first_frame
from playledger.plans import predictions
from playledger.schemas import EVENT_LOG, METRIC_NAMES, METRICS_HISTORY
from tests import odd_tables
from tests.support import (
    assert_rows,
    append_input_file,
    query_duckdb,
    create_df,
    collect_sorted_rows,
)

CUTOFF_MS = epoch_ms("2025-10-31")
FORECAST_FROM = datetime(2025, 10, 19, 12, tzinfo=timezone.utc)


def query_sessions(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query against the reference SQL CTEs described_sessions and usable_events."""
    cte_names = ("described_sessions", "usable_events")
    ctes = (f"{name} AS ({crosscheck.build_reference_sql(name)})" for name in cte_names)
    return (
        query_duckdb(data_dir, f"WITH {', '.join(ctes)} {sql}")
        .to_pandas()
        .set_index("sessid")
        .sort_index()
    )


def load_train_test_plays(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and held-out plays, split at the cutoff."""
    plays = query_sessions(
        data_dir,
        """SELECT sessid, first_server_ms, watched::DOUBLE / 60 AS watched_minutes,
                  sessid IN (SELECT sessid FROM usable_events WHERE cause = 'connection') AS stalled
           FROM described_sessions WHERE played""",
    )
    return (
        plays[plays.first_server_ms < CUTOFF_MS],
        plays[plays.first_server_ms >= CUTOFF_MS],
    )


def to_pandas_by_session(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("sessid").sort_index()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_stall_model_meets_auc_threshold_on_held_out_plays(spark, large_sample_dir):
    scored = to_pandas_by_session(
        predictions.predict_session_stalls(spark, large_sample_dir)
    )
    assert scored.stalled.equals(load_train_test_plays(large_sample_dir)[1].stalled)
    assert area_under_roc(scored.stalled, scored.probability) >= 0.65


def test_watch_time_model_beats_median_baseline_on_held_out_plays(
    spark, large_sample_dir
):
    scored = to_pandas_by_session(
        predictions.predict_watch_time(spark, large_sample_dir)
    )
    training, held_out = load_train_test_plays(large_sample_dir)
    pd.testing.assert_series_equal(scored.watched_minutes, held_out.watched_minutes)

    def mean_absolute_log_error(predicted_minutes) -> float:
        return np.abs(
            np.log1p(predicted_minutes) - np.log1p(held_out.watched_minutes)
        ).mean()

    assert mean_absolute_log_error(
        scored.predicted_minutes
    ) <= 0.9 * mean_absolute_log_error(training.watched_minutes.median())


def test_edge_case_plays_are_all_scored_and_saved_model_reproduces_scores(
    spark, odd_dir, out_dir
):
    scored = to_pandas_by_session(
        predictions.predict_session_stalls(spark, odd_dir, out_dir)
    )
    assert scored.stalled.equals(load_train_test_plays(odd_dir)[1].stalled)
    assert scored.probability.between(0, 1).all()

    (model_path,) = Path(out_dir, "models").iterdir()
    all_plays_df = predictions.predict_session_stalls(
        spark, odd_dir, cutoff="1970-01-01", model=str(model_path)
    )
    assert np.allclose(
        to_pandas_by_session(all_plays_df).probability[scored.index], scored.probability
    )


def test_plays_are_scored_with_an_empty_training_set(spark, odd_dir):
    scored = to_pandas_by_session(
        predictions.predict_watch_time(spark, odd_dir, cutoff="1970-01-01")
    )
    assert len(scored) == sum(map(len, load_train_test_plays(odd_dir)))
    assert scored.predicted_minutes.between(0, np.inf, inclusive="left").all()


def test_training_converges_and_predictions_may_exceed_a_day(spark):
    features_df = first_frame.build_first_frame_features(
        create_df(spark, EVENT_LOG, odd_tables.events())
    ).coalesce(1)
    labelled_df = features_df.withColumns(
        {"watched_minutes": lit(50_000.0), "stalled": col("log_startup") > 0}
    )
    models = first_frame.train_watch_time_model(
        labelled_df
    ), first_frame.train_stall_model(labelled_df)
    for model in models:
        *_, previous_loss, final_loss = model.stages[-1].summary.objectiveHistory
        assert previous_loss - final_loss < 10 * first_frame.TOLERANCE * previous_loss
    assert (
        to_pandas_by_session(
            first_frame.score_watch_time(models[0], features_df)
        ).predicted_minutes.median()
        > 24 * 60
    )


def test_features_ignore_events_after_the_first_frame(spark):
    events = odd_tables.events()
    first_frame_times = {}
    for tsclient, tsserver, sessid, event, _ in sorted(events):
        if event == "playing" and tsclient > 0 and tsserver > 0:
            first_frame_times.setdefault(sessid, tsclient)
    truncated_events = [
        row for row in events if row[0] <= first_frame_times.get(row[2], 0)
    ]

    def build_features(rows):
        return first_frame.build_first_frame_features(
            create_df(spark, EVENT_LOG, rows)
        ).drop("first_server_ms")

    assert len(truncated_events) < len(events)
    assert_rows(
        build_features(truncated_events), collect_sorted_rows(build_features(events))
    )


def get_validated_clusters(spark, data_dir: str) -> pd.DataFrame:
    """Return the clustered plays after validating their metrics against the reference SQL."""
    plays = to_pandas_by_session(
        predictions.cluster_sessions_by_quality(spark, data_dir)
    )
    expected = query_sessions(
        data_dir,
        """SELECT sessid, startup_ms, stalled_ms AS stall_ms, avg(kbps) AS bitrate_kbps
           FROM described_sessions JOIN usable_events USING (sessid)
           WHERE startup_ms IS NOT NULL AND kbps IS NOT NULL GROUP BY ALL""",
    )
    pd.testing.assert_frame_equal(plays.drop(columns="cluster"), expected)
    return plays


def test_clusters_are_compact_and_non_empty(spark, sample_dir):
    plays = get_validated_clusters(spark, sample_dir)
    log_features = np.log1p(plays.drop(columns="cluster"))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(plays.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == plays.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(plays)), plays.cluster].sum()
        <= 0.5 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_edge_case_plays_are_all_clustered(spark, odd_dir):
    assert get_validated_clusters(spark, odd_dir).cluster.between(0, 3).all()


def test_forecast_beats_mean_baseline_on_held_out_week(spark, sample_dir):
    forecast = (
        predictions.forecast_hourly_plays(spark, sample_dir).toArrow().to_pandas()
    )
    history = pd.read_parquet(f"{sample_dir}/metrics_history.parquet").fillna(
        {"plays": 0}
    )
    training = history[history.metric_hour < FORECAST_FROM]
    training_hours = (FORECAST_FROM - history.metric_hour.min()) / timedelta(hours=1)
    forecast["flat"] = forecast.video_id.map(
        training.groupby("video_id").plays.sum() / training_hours
    )
    stored_plays = forecast.merge(
        history, "left", ["metric_hour", "video_id"]
    ).plays.fillna(0)
    assert len(forecast) == 168 * training.video_id.nunique()
    assert (forecast.actual_plays == stored_plays).all()

    def relative_squared_error(df: pd.DataFrame) -> float:
        sum_squared_errors = (
            df[["forecast_plays", "flat"]]
            .sub(df.actual_plays, axis="index")
            .pow(2)
            .sum()
        )
        return sum_squared_errors.forecast_plays / sum_squared_errors.flat

    assert relative_squared_error(forecast) <= 1
    assert (
        relative_squared_error(forecast.groupby("metric_hour").sum(numeric_only=True))
        <= 0.8
    )


def test_forecast_captures_daily_seasonality_without_data_leakage(spark, data_dir):
    def make_history_row(hour: int, video: str, plays: int | None) -> tuple:
        metrics = (plays if name == "plays" else None for name in METRIC_NAMES)
        return FORECAST_FROM + timedelta(hours=hour), video, "title", *metrics

    history_rows = [
        make_history_row(hour, "evenings", 120)
        for hour in range(-24 * 70, 0)
        if hour % 24 == 8
    ]
    edge_case_rows = [
        make_history_row(-1, "unknown", None),
        make_history_row(-2, "negative", -1),
        make_history_row(5, "evenings", 9_999),
        make_history_row(0, "new", 3),
    ]
    result_df = predictions.forecast_hourly_plays(
        spark,
        append_input_file(data_dir, METRICS_HISTORY, history_rows + edge_case_rows),
    )
    forecast = (
        result_df.toArrow()
        .to_pandas()
        .pivot(index="metric_hour", columns="video_id")
        .forecast_plays
    )

    assert list(forecast.columns) == ["evenings", "negative", "unknown"]
    expected_plays = [120 * (hour % 24 == 8) for hour in range(168)]
    assert list(forecast.evenings) == pytest.approx(expected_plays, rel=0.1, abs=1)
    assert (forecast[["negative", "unknown"]] == 0).all(axis=None)
