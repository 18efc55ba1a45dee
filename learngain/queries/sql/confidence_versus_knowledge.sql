-- uses: participant_profile pre_post_summary_report
SELECT
    session, timepoint,
    count(*) AS n_attempts,
    count(*) FILTER (confidence >= 3 AND pct_correct < 80) AS n_overconfident,
    count(*) FILTER (confidence < 3 AND pct_correct >= 80) AS n_underconfident,
    CASE WHEN count(DISTINCT confidence) > 1 AND count(DISTINCT pct_correct) > 1 THEN corr(confidence, pct_correct) END
        AS correlation
FROM participant_profile
JOIN pre_post_summary_report USING (player, session, timepoint)
WHERE confidence IS NOT NULL AND pct_correct IS NOT NULL
GROUP BY session, timepoint
