WITH d AS (SELECT DISTINCT * FROM rides),
p AS (SELECT ride_id, rideable_type, try_cast(started_at AS TIMESTAMP) AS started_at,
             try_cast(ended_at AS TIMESTAMP) AS ended_at, start_station_name, end_station_name, member_casual
      FROM d),
l AS (SELECT *, date_diff('second', started_at, ended_at)::BIGINT AS ride_length_s FROM p)
SELECT *, year(started_at)::INTEGER AS year, month(started_at)::INTEGER AS month,
       (isodow(started_at) - 1)::INTEGER AS day_of_week, hour(started_at)::INTEGER AS hour
FROM l WHERE ride_length_s >= 0
