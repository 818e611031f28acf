SELECT file_name, count(DISTINCT delivery_id) AS delivery_count, max(published_at) AS last_published_at,
       max(arrived_at) AS last_arrived_at,
       floor(epoch((SELECT max(arrived_at) FROM series_rows) - last_arrived_at) / 3600)::BIGINT AS idle_hours,
       floor(max(epoch(arrived_at - published_at)) / 3600)::BIGINT AS worst_delay_hours,
       last_arrived_at + INTERVAL 2881 HOURS <= (SELECT max(arrived_at) FROM series_rows) AS stale
FROM series_rows GROUP BY file_name
