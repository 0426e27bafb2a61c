-- uses: described_sessions
WITH subnets AS (
    SELECT first_day AS day, array_to_string(parts[1:3], '.') || '.0/24' AS subnet, count(*) AS sessions,
           sum(connection_ms)::BIGINT AS connection_stall_ms,
           sum(stalled_ms) + 1000 * sum(watched)::DOUBLE AS total_ms
    FROM (SELECT *, string_split(geoip, '.') AS parts FROM described_sessions)
    WHERE len(parts) = 4 AND list_has_all([number::VARCHAR FOR number IN range(256)], parts)
    GROUP BY 1, 2
)
SELECT day, subnet, sessions, connection_stall_ms,
       coalesce(connection_stall_ms / nullif(total_ms, 0), 0) AS connection_ratio,
       connection_ratio * sum(total_ms) OVER whole_day / nullif(sum(connection_stall_ms) OVER whole_day, 0)
           AS times_overall
FROM subnets
WINDOW whole_day AS (PARTITION BY day)
