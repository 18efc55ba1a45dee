-- uses: wide_summary_report
SELECT
    round_even(avg(final_score_pre) * 100, 0) / 100 AS avg_before,
    round_even(avg(final_score_post) * 100, 0) / 100 AS avg_after,
    round_even((avg(final_score_post) - avg(final_score_pre)) * 100, 0) / 100 AS avg_improvement,
    round_even(sum(improved_flag) / count(*) * 100 * 100, 0) / 100 AS pct_improved
FROM wide_summary_report
