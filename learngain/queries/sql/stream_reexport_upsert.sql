WITH winners AS (
    SELECT source_file, delivery_id
    FROM reexport_rows
    GROUP BY source_file, delivery_id
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY max(exported_at) DESC, delivery_id DESC) = 1
),
delivered AS (
    SELECT DISTINCT
        *,
        coalesce(lower(answer), '') IN ('strongly disagree', 'disagree', 'agree', 'strongly agree') AS rated
    FROM reexport_rows
)
SELECT
    source_file, delivery_id,
    count(*) AS n_rows,
    count(*) FILTER (has_outcome AND NOT rated AND lower(outcome) = 'correct') AS n_correct,
    count(*) FILTER (rated) AS n_ratings
FROM delivered
JOIN winners USING (source_file, delivery_id)
GROUP BY source_file, delivery_id
