"""Reference SQL (DuckDB dialect) for the toll ingest and traffic counts."""

TOLL_EVENTS_CTE = """
m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM toll_messages),
f AS (SELECT partition, "offset", value, string_split(coalesce(value, ''), ',') AS parts FROM m),
p AS (
  SELECT partition, "offset", parts,
    try_strptime(regexp_replace(trim(parts[1]), '^[A-Za-z]{3}\\s+', ''), '%b %d %H:%M:%S %Y') AS t0,
    regexp_matches(regexp_replace(trim(parts[1]), '\\s+', ' ', 'g'),
                   '^[A-Za-z]{3} [A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}$') AS shaped,
    TRY_CAST(trim(parts[2]) AS INTEGER) AS vehicle_id,
    TRY_CAST(trim(parts[4]) AS SMALLINT) AS plaza_id
  FROM f WHERE trim(coalesce(value, '')) <> '' AND len(parts) = 4
),
events AS (
  SELECT partition, "offset", CAST(t0 AS TIMESTAMP) AS event_time, vehicle_id, parts[3] AS vehicle_type, plaza_id
  FROM p WHERE shaped AND t0 IS NOT NULL AND vehicle_id IS NOT NULL AND plaza_id BETWEEN 4000 AND 4010
)"""

TOLL_STREAM_INGEST_SQL = f"WITH {TOLL_EVENTS_CTE}\nSELECT * FROM events"

TOLL_TRAFFIC_BY_PLAZA_HOUR_SQL = f"""WITH {TOLL_EVENTS_CTE}
SELECT plaza_id, date_trunc('hour', event_time) AS hour, vehicle_type, COUNT(*) AS passes,
       COUNT(DISTINCT vehicle_id) AS vehicles
FROM events GROUP BY ALL"""
