-- uses: normalise_responses
WITH dated AS (
    SELECT normalise_responses.*, coalesce(exported_at < TIMESTAMP '2025-07-01 00:00:00', false) AS is_old
    FROM normalise_responses
    JOIN (SELECT source_file, source_row, exported_at FROM sheet_rows) USING (source_file, source_row)
), judged AS (
    SELECT * EXCLUDE (is_old), if(player IS NULL, is_old, bool_and(is_old) OVER (PARTITION BY player)) AS expired
    FROM dated
)
SELECT * REPLACE (
    if(expired, NULL, player) AS player,
    if(expired, NULL, intended_application) AS intended_application,
    if(expired, NULL, open_text) AS open_text,
    if(expired, NULL, planned_change) AS planned_change
)
FROM judged
