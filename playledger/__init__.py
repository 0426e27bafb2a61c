"""Video-player telemetry on Spark: ingest, event logs, playback sessions and an hourly mart."""

__version__ = "0.1.0"
