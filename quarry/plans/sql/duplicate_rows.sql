SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, end_station_name, member_casual,
       (count(*) - 1)::BIGINT AS extra_copies
FROM rides GROUP BY ALL HAVING count(*) > 1
