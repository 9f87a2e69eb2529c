WITH d AS (SELECT DISTINCT * FROM rides),
p AS (SELECT ride_id, rideable_type, try_cast(started_at AS TIMESTAMP) AS s,
             try_cast(ended_at AS TIMESTAMP) AS e, start_station_name, end_station_name, member_casual
      FROM d),
t AS (SELECT *, date_diff('second', s, e) AS ride_length_s, year(s) AS year, month(s) AS month,
             isodow(s) - 1 AS dow, hour(s) AS hour FROM p WHERE date_diff('second', s, e) >= 0),
base AS (SELECT year, month, member_casual, count(*) AS rides, avg(ride_length_s::DOUBLE) AS mean_length_s,
                sum(ride_length_s) AS total_length_s FROM t GROUP BY 1, 2, 3),
dw AS (SELECT year, month, member_casual, dow, row_number() OVER (PARTITION BY year, month, member_casual
              ORDER BY count(*) DESC, dow) AS rn FROM t GROUP BY 1, 2, 3, 4),
ss AS (SELECT year, month, member_casual, start_station_name AS st, row_number() OVER (PARTITION BY year, month, member_casual
              ORDER BY count(*) DESC, start_station_name) AS rn FROM t WHERE start_station_name IS NOT NULL GROUP BY 1, 2, 3, 4),
es AS (SELECT year, month, member_casual, end_station_name AS st, row_number() OVER (PARTITION BY year, month, member_casual
              ORDER BY count(*) DESC, end_station_name) AS rn FROM t WHERE end_station_name IS NOT NULL GROUP BY 1, 2, 3, 4),
hr AS (SELECT year, month, member_casual, hour, count(*) AS n, row_number() OVER (PARTITION BY year, month, member_casual
              ORDER BY count(*) DESC, hour) AS rn FROM t GROUP BY 1, 2, 3, 4)
SELECT b.year::INTEGER AS year, b.month::INTEGER AS month, b.member_casual, b.rides::BIGINT AS rides,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][dw.dow + 1] AS busiest_weekday,
       b.mean_length_s, b.total_length_s::BIGINT AS total_length_s, ss.st AS top_start_station,
       es.st AS top_end_station, lpad(hr.hour::VARCHAR, 2, '0') || ':00' AS peak_hour, hr.n::BIGINT AS peak_hour_rides
FROM base b
LEFT JOIN dw ON dw.year = b.year AND dw.month = b.month AND dw.member_casual = b.member_casual AND dw.rn = 1
LEFT JOIN ss ON ss.year = b.year AND ss.month = b.month AND ss.member_casual = b.member_casual AND ss.rn = 1
LEFT JOIN es ON es.year = b.year AND es.month = b.month AND es.member_casual = b.member_casual AND es.rn = 1
LEFT JOIN hr ON hr.year = b.year AND hr.month = b.month AND hr.member_casual = b.member_casual AND hr.rn = 1
