"""Deployment settings, read from the Spark configuration as ``spark.playledger.<name>``."""

from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

PREFIX = "spark.playledger."

# Default grace period for replaced files in continuously updated tables, which have concurrent readers.
_LIVE_GRACE_SECONDS = 3600.0


@dataclass(frozen=True)
class Settings:
    """Endpoints, credentials, and batching and timing options for jobs. See the README for details."""

    output_dir: str = ""

    kafka_servers: str = ""
    raw_topic: str = "video.telemetry.raw"
    dlq_topic: str = "video.telemetry.dlq"
    consumer_group_prefix: str = "playledger"
    starting_offsets: str = "latest"

    trigger_seconds: int = 0
    files_per_batch: int = 0
    offsets_per_batch: int = 0
    restarts: int = 3
    restart_delay_seconds: float = 10.0
    upkeep_seconds: int = 0
    grace_seconds: float = 0.0

    jdbc_url: str = field(default="", repr=False)
    jdbc_user: str = ""
    jdbc_password: str = field(default="", repr=False)
    jdbc_driver: str = ""
    jdbc_connections: int = 8
    jdbc_batch_rows: int = 200
    jdbc_rows_per_load: int = 1_000_000
    jdbc_retries: int = 3
    jdbc_retry_delay_seconds: float = 1.0

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Load settings from the session's configuration, using defaults for unset keys."""
        raw_values = (
            (setting, spark.conf.get(PREFIX + setting.name, None))
            for setting in fields(cls)
        )
        values = {
            setting.name: setting.type(text)
            for setting, text in raw_values
            if text is not None
        }
        if values.get("trigger_seconds"):
            values.setdefault("grace_seconds", _LIVE_GRACE_SECONDS)
        return cls(**values)
