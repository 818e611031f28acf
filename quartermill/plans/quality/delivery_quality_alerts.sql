SELECT delivery_id, count(*) AS row_count, count(*) FILTER (lacks_key) AS key_violations,
       count(*) FILTER (lacks_key OR year IS NULL OR value IS NULL) AS dropped,
       CASE WHEN key_violations > 0 THEN 'fail' WHEN 20 * dropped > row_count THEN 'warn'
            ELSE 'pass' END AS verdict
FROM typed_rows GROUP BY delivery_id
