-- uses: normalise_responses
SELECT
    date_trunc('week', exported_at)::DATE AS week_start, timepoint, topic,
    count(*) AS n_answers,
    count(*) FILTER (landed_at > exported_at + INTERVAL 24 HOUR) AS n_late,
    round_even(count(*) FILTER (is_correct) / count(*) * 100 * 100, 0) / 100 AS pct_correct
FROM normalise_responses
JOIN (SELECT source_file, source_row, exported_at, landed_at FROM sheet_rows) USING (source_file, source_row)
WHERE is_correct IS NOT NULL
GROUP BY week_start, timepoint, topic
