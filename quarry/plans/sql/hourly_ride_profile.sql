WITH d AS (SELECT DISTINCT * FROM rides),
p AS (SELECT ride_id, rideable_type, try_cast(started_at AS TIMESTAMP) AS s,
             try_cast(ended_at AS TIMESTAMP) AS e, start_station_name, end_station_name, member_casual
      FROM d),
t AS (SELECT *, date_diff('second', s, e) AS ride_length_s, year(s) AS year, month(s) AS month,
             isodow(s) - 1 AS dow, hour(s) AS hour FROM p WHERE date_diff('second', s, e) >= 0)
SELECT member_casual, hour::INTEGER AS hour, count(*)::BIGINT AS rides FROM t GROUP BY 1, 2
