"""Predictions made at a play's first frame: whether it will stall, and how long it will be watched.

Both are linear models over hashed features. Feature hashing needs no vocabulary, so model size is independent
of the number of videos and networks, and values unseen in training still get a prediction.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    when,
    zeroifnull,
)

from playledger.functions import labels, times, values
from playledger.functions.times import DAY_MS, HOUR_MS
from playledger.functions.values import is_event
from playledger.operators import sessions

_HASHED_FEATURES = 2**14
_REGULARIZATION = 1e-3
# Train until the relative loss improvement falls below this tolerance, with no practical iteration limit.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 2**31 - 1
# Numeric features are log ratios to these typical values. Missing values are imputed as typical.
_TYPICAL_STARTUP_MS = 1_500
_TYPICAL_KBPS = 2_500
# Cap on log-scale predictions, so that exponentiating does not overflow a double.
_MAX_LOG_VALUE = 709.0

_ATTRIBUTE_EVENTS = ("video_id", "uadev", "geoip", "bitrate")


def _get_first_session_attributes(events: DataFrame) -> DataFrame:
    """Return each session's first reported video, device, IP address and bitrate, with their timestamps."""
    valid_events = sessions.filter_valid_events(events, *_ATTRIBUTE_EVENTS).filter(
        ~is_event("bitrate") | values.is_well_formed("bitrate")
    )
    first_values = (
        F.min(when(is_event(name), sessions.statement())).alias(name)
        for name in _ATTRIBUTE_EVENTS
    )
    return valid_events.groupBy("sessid").agg(*first_values)


def _log_ratio(value: Column, baseline: int) -> Column:
    return zeroifnull(ln((value + 1) / baseline))


def _build_feature_columns() -> dict[str, Column]:
    last_reported_ms = greatest(*(f"{name}.tsserver" for name in _ATTRIBUTE_EVENTS))
    network = labels.network_prefix("geoip.value")
    return {
        "log_startup": _log_ratio(sessions.startup_ms(), _TYPICAL_STARTUP_MS),
        "log_bitrate": _log_ratio(col("bitrate.value").cast("double"), _TYPICAL_KBPS),
        "system": labels.operating_system("uadev.value"),
        "player": labels.player_version("uadev.value"),
        "network": network,
        "carrier": labels.network_prefix(network),
        "video": col("video_id.value"),
        "time_of_day": times.floor_to(last_reported_ms % DAY_MS, 3 * HOUR_MS).cast(
            "string"
        ),
    }


def build_first_frame_features(events: DataFrame, *outcome_columns: str) -> DataFrame:
    """Return one row per play with its features, ``first_server_ms`` and the requested outcome columns.

    Features only use events up to the play's first frame, based on client timestamps.
    """
    summary_columns = [
        "first_server_ms",
        "attempt_client_ms",
        "play_client_ms",
        *outcome_columns,
    ]
    plays = sessions.summarize(events, summary_columns).filter(
        isnotnull("play_client_ms")
    )
    first_frame_ms = col("play_client_ms")
    features = _build_feature_columns()
    as_of_attrs = {
        name: when(col(f"{name}.tsclient") <= first_frame_ms, col(name))
        for name in _ATTRIBUTE_EVENTS
    }
    enriched = plays.join(
        _get_first_session_attributes(events), "sessid", "left"
    ).withColumns(as_of_attrs)
    return enriched.withColumns(features).select(
        "sessid", "first_server_ms", *outcome_columns, *features
    )


def _fit(
    estimator: LogisticRegression | LinearRegression, train_df: DataFrame
) -> PipelineModel:
    """Fit a feature hashing and regression pipeline on the feature columns and ``label``.

    Two rows with null features, labelled 0 and 1, act as a weak prior. They keep the fit well defined when
    the training set is empty or all labels are the same.
    """
    features = list(_build_feature_columns())
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    train_df = train_df.select(*features, "label").unionByName(
        prior, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    estimator.setParams(regParam=_REGULARIZATION, standardization=False)
    estimator.setParams(tol=TOLERANCE, maxIter=_MAX_ITERATIONS)
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def train_stall_model(plays: DataFrame) -> PipelineModel:
    """Train a logistic regression model to predict the boolean ``stalled`` column."""
    return _fit(
        LogisticRegression(), plays.withColumn("label", col("stalled").cast("double"))
    )


def score_stalls(model: PipelineModel, plays: DataFrame) -> DataFrame:
    """Add the ``probability`` that each play stalls because of its connection."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(plays).select(*plays.columns, probability)


def train_watch_time_model(plays: DataFrame) -> PipelineModel:
    """Train a ridge regression model to predict ``watched_minutes``, log-transformed because of its long tail."""
    return _fit(LinearRegression(), plays.withColumn("label", log1p("watched_minutes")))


def score_watch_time(model: PipelineModel, plays: DataFrame) -> DataFrame:
    """Add each play's predicted watch time as ``predicted_minutes``."""
    minutes = expm1(least(greatest("prediction", lit(0)), lit(_MAX_LOG_VALUE)))
    return model.transform(plays).select(
        *plays.columns, minutes.alias("predicted_minutes")
    )
