WITH delivered AS (SELECT * FROM sheet_rows UNION ALL BY NAME SELECT * FROM reexport_rows),
winners AS (
    SELECT source_file, delivery_id
    FROM delivered
    GROUP BY source_file, delivery_id
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY max(exported_at) DESC, delivery_id DESC NULLS LAST) = 1
)
SELECT DISTINCT d.* EXCLUDE (exported_at, landed_at)
FROM delivered AS d
JOIN winners AS w ON d.source_file = w.source_file AND d.delivery_id IS NOT DISTINCT FROM w.delivery_id
