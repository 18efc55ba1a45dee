-- uses: wide_summary_report
SELECT
    session,
    count(*) AS n_pairs,
    avg(score_change) AS mean_change,
    stddev_samp(score_change) AS sd_change,
    CASE WHEN count(DISTINCT score_change) > 1 THEN mean_change / sd_change END AS effect_size,
    effect_size * sqrt(n_pairs) AS t_statistic
FROM wide_summary_report
WHERE score_change IS NOT NULL
GROUP BY session
