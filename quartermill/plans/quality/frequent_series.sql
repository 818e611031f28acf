SELECT series_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM typed_rows WHERE series_id IS NOT NULL GROUP BY series_id
QUALIFY row_estimate > 0.0035 * total_rows
