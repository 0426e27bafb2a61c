"""Audience and engagement analytics: funnels, retention, visits, cohorts and households."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from playledger.functions.times import MINUTE_MS
from playledger.functions.values import MILLION
from playledger.operators import sessions
from playledger.operators.components import connected_components
from playledger.operators.intervals import cell_of, chained_cells, overlap_by_minute
from playledger.operators.skew import (
    hash_salt,
    with_running_aggregates,
    salted_left_join,
)
from playledger.sources.workspace import materialize

RETENTION_MINUTES = (0, 1, 2, 5, 10, 20, 30, 45, 60, 90, 120)


def plays_by_minute(events: DataFrame) -> DataFrame:
    """Count started, active and peak concurrent plays per minute across all videos."""
    plays = sessions.summarize(events, ["play_server_ms", "last_server_ms"]).filter(
        sessions.played()
    )
    intervals = plays.select(
        sessions.play_start_ms().alias("start_ms"),
        sessions.play_end_ms().alias("end_ms"),
    )
    return overlap_by_minute(intervals).withColumnsRenamed(
        {"started": "started_plays", "active": "active_plays", "peak": "peak_plays"}
    )


def funnel(events: DataFrame, engaged_seconds: int = 60) -> DataFrame:
    """Count attempted, started, engaged and completed sessions per day and video."""
    profiles = sessions.build_profiles_with_video(
        events,
        "first_server_ms",
        "attempt_client_ms",
        "play_server_ms",
        "ended_server_ms",
        "watched_micros",
    )
    attempted = profiles.filter(isnotnull("attempt_client_ms"))
    is_engaged = col("watched_micros") >= engaged_seconds * MILLION
    stages = attempted.groupBy(sessions.first_day(), "video_id").agg(
        count("*").alias("attempted"),
        count_if(sessions.played()).alias("started"),
        count_if(is_engaged).alias("engaged"),
        count_if(is_engaged & isnotnull("ended_server_ms")).alias("completed"),
    )
    return stages.withColumn("completion_rate", col("completed") / col("attempted"))


def retention_curves(events: DataFrame) -> DataFrame:
    """Count the plays per video whose watch time reaches each threshold in :data:`RETENTION_MINUTES`."""
    watched_micros = zeroifnull("watched_micros")
    threshold_counts = (
        struct(
            lit(minutes).alias("minute_mark"),
            count_if(watched_micros >= minutes * 60 * MILLION).alias("plays_reaching"),
        )
        for minutes in RETENTION_MINUTES
    )
    plays = sessions.build_profiles_with_video(events, "watched_micros")
    videos = plays.groupBy("video_id").agg(
        count("*").alias("plays"), array(*threshold_counts).alias("marks")
    )
    curves = videos.select("video_id", "plays", inline("marks"))
    return curves.withColumn(
        "retained_share", col("plays_reaching") / col("plays")
    ).drop("plays")


def engagement_by_stalling(events: DataFrame) -> DataFrame:
    """Aggregate watch time, completion and errors by session stall ratio: none, <1%, <5% or >=5%."""
    profiles = sessions.build_profiles(
        events, "watched_micros", "stall_ms", "ended_server_ms", "error_server_ms"
    )
    stall_micros = zeroifnull("stall_ms") * 1000.0
    screen_micros = stall_micros + col("watched_micros")
    band = (
        when(stall_micros == 0, "none")
        .when(100 * stall_micros < screen_micros, "low")
        .when(20 * stall_micros < screen_micros, "medium")
        .otherwise("high")
    )
    watched_sessions = profiles.filter("watched_micros > 0")
    return watched_sessions.groupBy(band.alias("band")).agg(
        count("*").alias("sessions"),
        (avg("watched_micros") / MILLION / 60).alias("avg_minutes"),
        (count("ended_server_ms") / count("*")).alias("ended_share"),
        (count("error_server_ms") / count("*")).alias("error_share"),
    )


def return_cohorts(events: DataFrame) -> DataFrame:
    """Group devices into cohorts by first-seen day and count each cohort's active devices per day.

    Partitions of both windows hold at most one row per day.
    """
    profiles = sessions.build_profiles(events, "uadev", "first_server_ms").filter(
        isnotnull("uadev")
    )
    active_days = profiles.select("uadev", sessions.first_day()).distinct()
    with_cohort = active_days.withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("uadev"))
    )
    days_since = datediff("day", "cohort_day").alias("days_since")
    device_counts = with_cohort.groupBy("cohort_day", days_since).agg(
        count("*").alias("devices")
    )
    with_size = device_counts.withColumn(
        "cohort_size", F.max("devices").over(Window.partitionBy("cohort_day"))
    )
    return with_size.withColumn("return_rate", col("devices") / col("cohort_size"))


def sessionize_visits(events: DataFrame, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Merge each device's sessions into visits, split on inactivity gaps longer than ``gap_ms``."""
    profiles = sessions.build_profiles(
        events,
        "uadev",
        "video_id",
        "first_server_ms",
        "last_server_ms",
        "watched_micros",
    )
    renamed = profiles.withColumnsRenamed(
        {"first_server_ms": "start_ms", "last_server_ms": "end_ms"}
    )
    intervals = materialize(renamed.filter(isnotnull("uadev")))
    cells = chained_cells(intervals, "uadev", gap_ms).select("uadev", "cell", "span_ms")
    visit_sessions = intervals.select("*", cell_of(gap_ms)).join(
        cells, ["uadev", "cell"]
    )
    visits = visit_sessions.groupBy("uadev", "span_ms").agg(
        F.max("end_ms").alias("end_ms"),
        count("*").alias("sessions"),
        count_distinct("video_id").alias("videos"),
        sessions.total_watched_seconds().alias("watched_seconds"),
    )
    return visits.withColumnRenamed("span_ms", "start_ms")


def next_videos(
    events: DataFrame, limit: int, gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Return the most frequent next videos for each video, with their share of its transitions.

    A transition occurs when a device's next session is for a different video and starts at most
    ``gap_ms`` after the current session ends.
    """
    profiles = sessions.build_profiles(
        events, "uadev", "video_id", "first_server_ms", "last_server_ms"
    )
    sort_cols = ["first_server_ms", "sessid"]
    with_previous = with_running_aggregates(
        profiles.dropna(),
        keys=["uadev"],
        order=sort_cols,
        previous=(F.max, struct(*sort_cols, "last_server_ms", "video_id")),
    )
    from_video = col("previous.video_id")
    to_video = col("video_id")
    idle_ms = col("first_server_ms") - col("previous.last_server_ms")
    transitions = with_previous.filter((idle_ms <= gap_ms) & (from_video != to_video))
    by_pair = transitions.groupBy(
        from_video.alias("video_id"), to_video.alias("next_video_id")
    )
    counts = materialize(by_pair.agg(count("*").alias("moves")))

    totals = counts.groupBy("video_id").agg(F.sum("moves").alias("all_moves"))
    position = F.row_number().over(
        Window.partitionBy("video_id").orderBy(desc("moves"), "next_video_id")
    )
    top_transitions = counts.withColumn("position", position).filter(
        col("position") <= limit
    )
    transition_share = (col("moves") / col("all_moves")).alias("move_share")
    return top_transitions.join(totals, "video_id").select(
        "video_id", "position", "next_video_id", "moves", transition_share
    )


def _build_household_edges(device_ips: DataFrame, max_devices_per_ip: int) -> DataFrame:
    """Build edges (a, b) from each device on a residential IP to the lowest device ID on that IP."""
    ip_window = Window.partitionBy("geoip")
    # One device over the threshold is enough to classify an IP as a public network. Spark applies this
    # limit before the shuffle, so the devices behind a carrier IP never all land in one task.
    row_number = F.row_number().over(ip_window.orderBy("uadev"))
    numbered = device_ips.filter(isnotnull("geoip")).withColumn("number", row_number)
    edges = numbered.filter(col("number") <= max_devices_per_ip + 1).select(
        col("uadev").alias("a"),
        F.min("uadev").over(ip_window).alias("b"),
        count("*").over(ip_window).alias("devices"),
    )
    return edges.filter((col("devices") <= max_devices_per_ip) & (col("a") != col("b")))


def assign_households(events: DataFrame, max_devices_per_ip: int = 8) -> DataFrame:
    """Assign each device to a household: a connected component of devices sharing residential IPs.

    An IP with more than ``max_devices_per_ip`` devices is treated as a public network and adds no edges.
    """
    attributes = sessions.get_attributes(events, "uadev", "geoip").filter(
        isnotnull("uadev")
    )
    device_ips = materialize(attributes.select("uadev", "geoip").distinct())
    components = connected_components(
        _build_household_edges(device_ips, max_devices_per_ip)
    )
    devices = device_ips.select("uadev").distinct()
    with_component = devices.join(
        components.withColumnRenamed("node", "uadev"), "uadev", "left"
    )
    members = with_component.withColumn("component", coalesce("component", "uadev"))
    households = members.groupBy("component").agg(
        F.min("uadev").alias("household"), count("*").alias("household_devices")
    )
    return salted_left_join(
        members, households, ["component"], hash_salt("uadev")
    ).drop("component")
