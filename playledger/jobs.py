"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playledger.plans import (
    audience,
    dashboards,
    estimates,
    intake,
    logs,
    mart,
    predictions,
    quality,
    sessions,
    upkeep,
)
from playledger.streaming import boards, gateway, live_logs, traffic
from playledger.streaming import logs as log_streams
from playledger.streaming import sessions as session_streams

MODULES = (
    gateway,
    log_streams,
    live_logs,
    traffic,
    session_streams,
    boards,
    intake,
    upkeep,
    logs,
    sessions,
    mart,
    dashboards,
    quality,
    audience,
    estimates,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}
