WITH fields AS (
    SELECT replace(node.fullkey[3:], '"', '') AS field,
           CASE node.type WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN NULL
                WHEN 'UBIGINT' THEN 'long' WHEN 'BIGINT' THEN 'long' ELSE lower(node.type) END AS kind
    FROM (SELECT unnest(items) AS record FROM parsed_responses), json_tree(record) AS node
    WHERE node.fullkey <> '$' AND NOT contains(node.fullkey, '['))
SELECT field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled
FROM fields GROUP BY field
