"""Prediction jobs that train on data before a cutoff and return predictions alongside actuals from the cutoff on."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, zeroifnull

from playledger.functions.times import epoch_ms
from playledger.functions.values import MILLION
from playledger.models import first_frame, forecast, segments
from playledger.schemas import EVENT_LOG, METRICS_HISTORY
from playledger.sources.inputs import read_table
from playledger.sources.workspace import (
    make_unique_path,
    materialize,
    resolve_output_folder,
)

__all__ = [
    "predict_session_stalls",
    "predict_watch_time",
    "cluster_sessions_by_quality",
    "forecast_hourly_plays",
]

logger = logging.getLogger(__name__)


def _split(plays: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split plays into a training set (first seen before the cutoff) and a test set."""
    materialized_df = materialize(plays)
    is_before_cutoff = col("first_server_ms") < epoch_ms(cutoff)
    return materialized_df.filter(is_before_cutoff), materialized_df.filter(
        ~is_before_cutoff
    )


def _save_model(model: PipelineModel, out_dir: str, name: str) -> str:
    """Save a model to a new folder and return its path."""
    path = make_unique_path(f"{out_dir}/models", name)
    model.save(path)
    logger.info("Saved the %s model to %s", name, path)
    return path


def predict_session_stalls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = "2025-10-31",
    model: str = "",
) -> DataFrame:
    """Predict from first-frame features whether a play will have a connection-induced stall.

    Trains and saves a new model unless ``model`` is the path to a previously saved one.
    """
    plays = first_frame.build_first_frame_features(
        read_table(spark, data_dir, EVENT_LOG), "connection_stall_ms"
    )
    train_df, test_df = _split(
        plays.withColumn("stalled", isnotnull("connection_stall_ms")), cutoff
    )
    if not model:
        model = _save_model(
            first_frame.train_stall_model(train_df),
            resolve_output_folder(spark, out_dir),
            "stalls",
        )
    scored_df = first_frame.score_stalls(PipelineModel.load(model), test_df)
    return scored_df.select("sessid", "stalled", "probability")


def predict_watch_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = "2025-10-31",
    model: str = "",
) -> DataFrame:
    """Predict each play's watch time from first-frame features.

    Trains and saves a new model unless ``model`` is the path to a previously saved one.
    """
    plays = first_frame.build_first_frame_features(
        read_table(spark, data_dir, EVENT_LOG), "watched_micros"
    )
    minutes = zeroifnull("watched_micros") / MILLION / 60
    train_df, test_df = _split(plays.withColumn("watched_minutes", minutes), cutoff)
    if not model:
        trained_model = first_frame.train_watch_time_model(train_df)
        model = _save_model(
            trained_model, resolve_output_folder(spark, out_dir), "watch_time"
        )
    scored_df = first_frame.score_watch_time(PipelineModel.load(model), test_df)
    return scored_df.select("sessid", "watched_minutes", "predicted_minutes")


def cluster_sessions_by_quality(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster plays into quality-of-experience segments by startup time, stalling and bitrate."""
    plays = materialize(
        segments.compute_qoe_metrics(read_table(spark, data_dir, EVENT_LOG))
    )
    return segments.cluster_plays(plays, clusters)


def forecast_hourly_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2025-10-19 12:00",
    hours: int = 168,
) -> DataFrame:
    """Forecast each video's hourly plays from the mart's history, for capacity planning."""
    return forecast.forecast_plays(
        read_table(spark, data_dir, METRICS_HISTORY), epoch_ms(cutoff), hours
    )
