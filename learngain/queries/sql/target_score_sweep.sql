-- uses: wide_summary_report
SELECT
    session,
    target::INT AS target,
    count(*) AS n_enrolments,
    round_even(count(*) FILTER (final_score_pre >= target) / count(*) * 100 * 100, 0) / 100 AS pct_before,
    round_even(count(*) FILTER (final_score_post >= target) / count(*) * 100 * 100, 0) / 100 AS pct_after
FROM wide_summary_report, generate_series(1000, 12000, 1000) AS targets(target)
GROUP BY session, target
