-- uses: described_sessions
WITH RECURSIVE device_addresses AS (
    SELECT DISTINCT uadev, geoip FROM described_sessions WHERE uadev IS NOT NULL
), at_home AS (
    SELECT * FROM device_addresses WHERE geoip IS NOT NULL QUALIFY count(*) OVER (PARTITION BY geoip) <= 8
), reachable AS (
    SELECT uadev, uadev AS other FROM device_addresses
    UNION
    SELECT reachable.uadev, b.uadev
    FROM reachable JOIN at_home AS a ON a.uadev = reachable.other JOIN at_home AS b ON b.geoip = a.geoip
)
SELECT uadev, min(other) AS household, count(*) AS household_devices FROM reachable GROUP BY uadev
