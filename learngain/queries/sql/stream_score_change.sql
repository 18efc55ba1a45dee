-- uses: wide_summary_report
SELECT player, session, final_score_pre, final_score_post, score_change, improved_flag, meets_target_after
FROM wide_summary_report
WHERE score_change IS NOT NULL
