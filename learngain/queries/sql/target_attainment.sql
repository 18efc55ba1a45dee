-- uses: wide_summary_report
SELECT
    count(*) AS n_enrolments,
    round_even(sum(meets_target_before) / count(*) * 100 * 100, 0) / 100 AS pct_before,
    round_even(sum(meets_target_after) / count(*) * 100 * 100, 0) / 100 AS pct_after
FROM wide_summary_report
