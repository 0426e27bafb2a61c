"""Reports that trace poor playback to a player release, a network, an error code or a player state."""

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import quality, transitions
from playledger.schemas import EVENT_LOG
from playledger.sources.inputs import read_table

__all__ = [
    "quality_by_player",
    "startup_percentiles",
    "error_code_breakdown",
    "subnet_stall_hotspots",
    "incident_root_causes",
    "error_risk_by_event",
]


def quality_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily failures, startup time and rebuffering across player releases to detect regressions."""
    return quality.summarize_by_player(read_table(spark, data_dir, EVENT_LOG))


def startup_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail startup times per day and video, since averages hide tail latency."""
    return quality.startup_percentiles(read_table(spark, data_dir, EVENT_LOG))


def error_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's error codes by the number of affected sessions, before and during playback."""
    return quality.rank_error_codes(read_table(spark, data_dir, EVENT_LOG))


def subnet_stall_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare connection stalls per day and IPv4 subnet with the daily baseline to locate network issues."""
    return quality.compute_subnet_rebuffering(read_table(spark, data_dir, EVENT_LOG))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most general video, player and network combinations with a high rate of bad sessions."""
    return quality.find_root_causes(read_table(spark, data_dir, EVENT_LOG))


def error_risk_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each outcome (error, end or abandonment) per video and player state."""
    return transitions.compute_outcome_probabilities(
        read_table(spark, data_dir, EVENT_LOG)
    )
