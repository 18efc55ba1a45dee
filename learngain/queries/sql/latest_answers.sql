-- uses: normalise_responses
SELECT
    player, session, timepoint, question, source_file, source_row, answer, is_correct, likert_score,
    count(*) OVER (PARTITION BY player, session, timepoint, question) AS n_responses
FROM normalise_responses
JOIN (SELECT source_file, source_row, exported_at FROM sheet_rows) USING (source_file, source_row)
WHERE player IS NOT NULL AND question IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player, session, timepoint, question ORDER BY exported_at DESC, source_file DESC, source_row DESC
) = 1
