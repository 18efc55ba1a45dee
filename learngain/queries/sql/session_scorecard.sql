-- uses: wide_summary_report
SELECT
    session,
    count(*) AS n_enrolments,
    count(*) - count(num_correct_post) AS n_pre_only,
    count(*) - count(num_correct_pre) AS n_post_only,
    round_even(avg(final_score_pre) * 100, 0) / 100 AS avg_before,
    round_even(avg(final_score_post) * 100, 0) / 100 AS avg_after,
    round_even((avg(final_score_post) - avg(final_score_pre)) * 100, 0) / 100 AS avg_improvement,
    round_even(sum(improved_flag) / count(*) * 100 * 100, 0) / 100 AS pct_improved,
    round_even(sum(meets_target_before) / count(*) * 100 * 100, 0) / 100 AS pct_target_before,
    round_even(sum(meets_target_after) / count(*) * 100 * 100, 0) / 100 AS pct_target_after
FROM wide_summary_report
GROUP BY session
