-- uses: wide_summary_report
SELECT
    session,
    count(final_score_pre) FILTER (final_score_post IS NOT NULL) AS n_stayed,
    count(final_score_pre) FILTER (final_score_post IS NULL) AS n_left,
    avg(final_score_pre) FILTER (final_score_post IS NOT NULL) AS avg_before_stayed,
    avg(final_score_pre) FILTER (final_score_post IS NULL) AS avg_before_left,
    avg(final_score_post) - avg(final_score_pre) AS reported_improvement,
    avg(final_score_post - final_score_pre) AS paired_improvement,
    reported_improvement - paired_improvement AS bias
FROM wide_summary_report
GROUP BY session
