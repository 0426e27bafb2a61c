"""Playback quality breakdowns that complement the mart: by player, network, error code and day."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from playledger.functions import labels, times
from playledger.functions.arithmetic import ratio, total, sum_if
from playledger.operators import sessions, skew
from playledger.sources.workspace import materialize

_ROOT_CAUSE_DIMENSIONS = ("video_id", "player", "network")
# Products of two counts can exceed 64 bits.
_DECIMAL_COUNT_TYPE = "decimal(16)"


def summarize_by_player(events: DataFrame) -> DataFrame:
    """Aggregate failures, mean startup time and rebuffering per day and player version."""
    profiles_df = sessions.build_profiles(
        events,
        "uadev",
        "first_server_ms",
        "attempt_client_ms",
        "play_client_ms",
        "play_server_ms",
        "error_server_ms",
        "watched_micros",
        "stall_ms",
    )
    has_played = sessions.played()
    has_error = isnotnull("error_server_ms")
    return profiles_df.groupBy(
        sessions.first_day(), labels.player_version_or_unknown("uadev").alias("player")
    ).agg(
        count("*").alias("sessions"),
        count_if(has_played).alias("plays"),
        count_if(has_error & ~has_played).alias("start_failures"),
        count_if(has_error & has_played).alias("playback_failures"),
        avg(sessions.startup_ms()).alias("avg_startup_ms"),
        ratio(F.sum("stall_ms"), sessions.total_screen_ms()).alias("rebuffering_ratio"),
    )


def startup_percentiles(events: DataFrame, slow_ms: int = 2_000) -> DataFrame:
    """Compute exact p50, p90 and p99 startup times and the share of slow starts per day and video."""
    group_keys = ["day", "video_id"]
    profiles_df = sessions.build_profiles_with_video(
        events, "attempt_client_ms", "play_client_ms", "play_server_ms"
    )
    startups_df = profiles_df.withColumns(
        {"day": times.utc_date("play_server_ms"), "wait_ms": sessions.startup_ms()}
    )
    distribution_df = skew.compute_distribution(
        startups_df.filter(isnotnull("wait_ms")), group_keys, "wait_ms"
    )
    return distribution_df.groupBy(group_keys).agg(
        F.sum("occurrences").alias("startups"),
        *(
            skew.percentile("wait_ms", percent).alias(f"p{percent}_ms")
            for percent in (50, 90, 99)
        ),
        (sum_if(col("wait_ms") > slow_ms, "occurrences") / F.sum("occurrences")).alias(
            "slow_share"
        ),
    )


def rank_error_codes(events: DataFrame) -> DataFrame:
    """Rank error codes by the number of affected sessions, per day and phase (start or playback).

    Error codes are free text, so their cardinality may be high within a day or even a session.
    """
    day = times.utc_date("tsserver").alias("day")
    error_code = col("value").alias("error_code")
    errors_df = sessions.summarize(events, ["errors"], day, error_code)
    plays_df = sessions.summarize(events, ["play_server_ms"])
    joined_df = skew.salted_left_join(
        errors_df, plays_df, ["sessid"], skew.hash_salt("day", "error_code")
    )
    phase = when(sessions.played(), "playback").otherwise("start").alias("phase")
    error_counts_df = joined_df.groupBy("day", phase, "error_code").agg(
        F.sum("errors").alias("errors"), count("*").alias("sessions")
    )
    sort_order = [desc("sessions"), "error_code"]
    ranked_df = skew.with_running_aggregates(
        skew.with_range_chunks(error_counts_df, ["day", "phase", *sort_order]),
        keys=["day", "phase"],
        chunk=col("chunk"),
        order=sort_order,
        codes_ahead=(F.sum, lit(1)),
        errors_ahead=(F.sum, "errors"),
    )
    return ranked_df.select(
        *error_counts_df.columns,
        (col("errors") / col("errors_ahead_overall")).alias("error_share"),
        (col("codes_ahead") + 1).cast("int").alias("position"),
    )


def compute_subnet_rebuffering(events: DataFrame) -> DataFrame:
    """Compute connection-induced rebuffering per day and IPv4 subnet, and relative to the daily baseline."""
    profiles_df = sessions.build_profiles(
        events,
        "geoip",
        "first_server_ms",
        "watched_micros",
        "stall_ms",
        "connection_stall_ms",
    )
    ipv4_sessions_df = profiles_df.withColumn(
        "subnet", labels.ipv4_subnet("geoip")
    ).filter(isnotnull("subnet"))
    subnet_totals_df = materialize(
        ipv4_sessions_df.groupBy(sessions.first_day(), "subnet").agg(
            count("*").alias("sessions"),
            total("connection_stall_ms").alias("connection_stall_ms"),
            sessions.total_screen_ms().alias("screen_ms"),
        )
    )
    day_ratio = ratio(F.sum("connection_stall_ms"), F.sum("screen_ms"))
    daily_ratios_df = subnet_totals_df.groupBy("day").agg(day_ratio.alias("day_ratio"))
    connection_ratio = ratio("connection_stall_ms", "screen_ms")
    return subnet_totals_df.join(daily_ratios_df, "day").select(
        "day",
        "subnet",
        "sessions",
        "connection_stall_ms",
        connection_ratio.alias("connection_ratio"),
        try_divide(connection_ratio, "day_ratio").alias("times_overall"),
    )


def _build_dimension_cube(events: DataFrame) -> DataFrame:
    """Count total and bad sessions per day for every combination of video, player and network."""
    profiles_df = sessions.build_profiles(
        events,
        "video_id",
        "uadev",
        "geoip",
        "first_server_ms",
        "error_server_ms",
        "stalls",
    )
    flagged_df = profiles_df.dropna(subset=["video_id", "uadev", "geoip"]).select(
        sessions.first_day(),
        "video_id",
        labels.player_version("uadev").alias("player"),
        labels.network_prefix("geoip").alias("network"),
        (isnotnull("error_server_ms") | (col("stalls") >= 3)).alias("bad"),
    )
    grouping_sets = [
        ["day", *names]
        for size in range(len(_ROOT_CAUSE_DIMENSIONS) + 1)
        for names in combinations(_ROOT_CAUSE_DIMENSIONS, size)
    ]
    return flagged_df.groupingSets(grouping_sets, "day", *_ROOT_CAUSE_DIMENSIONS).agg(
        count("*").alias("sessions"), count_if("bad").alias("bad_sessions")
    )


def _group_key(fixed: tuple[str, ...]) -> Column:
    """Build an array key with the row's values for the ``fixed`` dimensions and null for the others."""
    return array(
        *(col(name) if name in fixed else lit(None) for name in _ROOT_CAUSE_DIMENSIONS)
    )


def _filter_most_general(groups: DataFrame) -> DataFrame:
    """Keep the groups that have no ancestor (a rollup over some of their dimensions) in the input."""
    dimension_subsets = [
        subset
        for size in range(1, len(_ROOT_CAUSE_DIMENSIONS))
        for subset in combinations(_ROOT_CAUSE_DIMENSIONS, size)
    ]
    ancestor_keys = array_except(
        array(*map(_group_key, dimension_subsets)), array("label")
    )
    keyed_df = groups.withColumn("label", _group_key(_ROOT_CAUSE_DIMENSIONS))
    ancestors_df = keyed_df.select(
        "day", "label", explode(ancestor_keys).alias("wider")
    )
    existing_keys_df = keyed_df.select("day", col("label").alias("wider"))
    redundant_df = ancestors_df.join(existing_keys_df, ["day", "wider"], "left_semi")
    return keyed_df.join(redundant_df, ["day", "label"], "left_anti").drop("label")


def find_root_causes(events: DataFrame) -> DataFrame:
    """Find each day's most general video, player and network combinations with a high bad-session rate.

    A session is bad if it has an error or at least three stalls. A combination needs at least two bad
    sessions, 1% of the day's bad sessions and 1.5 times the daily rate, so at most 700 qualify per day.
    """
    cube_df = materialize(_build_dimension_cube(events))
    bad_count = col("bad_sessions").cast(_DECIMAL_COUNT_TYPE)
    session_count = col("sessions").cast(_DECIMAL_COUNT_TYPE)
    daily_totals_df = cube_df.filter(isnull(coalesce(*_ROOT_CAUSE_DIMENSIONS)))
    baseline_df = daily_totals_df.select(
        "day", bad_count.alias("day_bad"), session_count.alias("day_size")
    )
    observed = bad_count * col("day_size")
    expected = session_count * col("day_bad")
    is_anomalous = (
        (bad_count >= 2)
        & (100 * bad_count >= col("day_bad"))
        & (2 * observed >= 3 * expected)
    )
    lift = observed.cast("double") / expected.cast("double")
    anomalies_df = cube_df.join(baseline_df, "day").filter(is_anomalous)
    return _filter_most_general(
        anomalies_df.select(*cube_df.columns, lift.alias("lift"))
    )
