-- uses: dated_history
WITH stored AS (
    SELECT *,
           [attempts, plays, active_plays, ended_plays, concurrent_plays, unique_devices, total_minutes,
            minutes_ended_play, video_startup_time_avg_ms, video_restart_time_avg_ms, video_start_failures,
            video_playback_failures, exit_before_video_start, average_bitrate_kbps, rebuffering_ratio,
            connection_induced_rebuffering_ratio, average_frame_rate] AS metrics,
           if(isnan(rebuffering_ratio), NULL, rebuffering_ratio) AS total_ratio,
           if(isnan(connection_induced_rebuffering_ratio), NULL, connection_induced_rebuffering_ratio)
               AS cause_ratio
    FROM dated_history
)
SELECT *
FROM (SELECT metric_hour, video_id, unnest([
                 if(list_count(metrics) < 17, 'NULL_METRIC', NULL),
                 if(list_min(metrics) < 0, 'NEGATIVE_METRIC', NULL),
                 if(total_ratio > 1 OR cause_ratio > 1, 'RATIO_ABOVE_ONE', NULL),
                 if(cause_ratio > total_ratio, 'CAUSE_ABOVE_TOTAL', NULL),
                 if(concurrent_plays > active_plays, 'PEAK_ABOVE_ACTIVE', NULL),
                 if(plays > active_plays, 'PLAYS_ABOVE_ACTIVE', NULL),
                 if(metric_hour <> date_trunc('hour', metric_hour), 'NOT_WHOLE_HOUR', NULL)]) AS rule
      FROM stored)
WHERE rule IS NOT NULL
