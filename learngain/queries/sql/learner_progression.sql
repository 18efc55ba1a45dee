-- uses: wide_summary_report
WITH starts AS (
    SELECT player, session, min(exported_at) AS started_at
    FROM normalise_responses
    JOIN (SELECT source_file, source_row, exported_at FROM sheet_rows) USING (source_file, source_row)
    GROUP BY player, session
)
SELECT
    player, session,
    (row_number() OVER taken)::INT AS step,
    started_at::DATE AS started_on,
    lag(session) OVER taken AS previous_session,
    (started_at::DATE - lag(started_at::DATE) OVER taken)::INT AS days_since,
    round_even((pct_correct_pre - lag(pct_correct_post) OVER taken) * 100, 0) / 100 AS carry_over
FROM wide_summary_report
JOIN starts USING (player, session)
WINDOW taken AS (PARTITION BY player ORDER BY started_at, session)
