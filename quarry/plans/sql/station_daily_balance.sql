WITH r AS (
  SELECT try_cast(started_at AS TIMESTAMP) AS s, try_cast(ended_at AS TIMESTAMP) AS e,
         regexp_replace(start_station_name, '^\s+|\s+$', '', 'g') AS a, regexp_replace(end_station_name, '^\s+|\s+$', '', 'g') AS b
  FROM (SELECT DISTINCT * FROM rides)),
m AS (
  SELECT a AS station, s AS moment, 1 AS d FROM r WHERE e >= s AND a <> ''
  UNION ALL
  SELECT b, e, -1 FROM r WHERE e >= s AND b <> ''),
x AS (
  SELECT station, moment::DATE AS day, d, sum(d) OVER (PARTITION BY station, moment::DATE ORDER BY moment, d ROWS UNBOUNDED PRECEDING) AS missing
  FROM m)
SELECT station, day, (count(*) FILTER (d = 1))::BIGINT AS departures, (count(*) FILTER (d = -1))::BIGINT AS arrivals,
       greatest(max(missing), 0)::BIGINT AS bikes_needed
FROM x GROUP BY station, day
