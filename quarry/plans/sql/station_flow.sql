WITH d AS (SELECT DISTINCT * FROM rides),
p AS (SELECT ride_id, rideable_type, try_cast(started_at AS TIMESTAMP) AS s,
             try_cast(ended_at AS TIMESTAMP) AS e, start_station_name, end_station_name, member_casual
      FROM d),
t AS (SELECT *, date_diff('second', s, e) AS ride_length_s, year(s) AS year, month(s) AS month
      FROM p WHERE date_diff('second', s, e) >= 0)
SELECT year::INTEGER AS year, month::INTEGER AS month, member_casual, start_station_name, end_station_name,
       count(*)::BIGINT AS rides, avg(ride_length_s::DOUBLE) AS mean_length_s
FROM t WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
