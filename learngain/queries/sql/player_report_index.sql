-- uses: pre_post_summary_report
WITH records AS (
    SELECT timepoint || '_summary' AS report, player, session FROM pre_post_summary_report
    UNION
    SELECT unnest(['wide_summary', 'participant_summary']), player, session FROM pre_post_summary_report
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY player, session) AS position, player, session
FROM records
