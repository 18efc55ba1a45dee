-- uses: pre_post_summary_report
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY timepoint ORDER BY final_score NULLS LAST) AS lowest_rank,
        count(*) OVER (PARTITION BY timepoint, final_score) AS n_tied,
        count(final_score) OVER (PARTITION BY timepoint) AS n_scores
    FROM pre_post_summary_report
),
attempts AS (
    SELECT *, CASE WHEN final_score IS NOT NULL THEN (lowest_rank + (n_tied - 1) / 2) / n_scores * 100 END AS percentile
    FROM ranked
)
SELECT
    player, session, session_name,
    post.avg_answer_time_sec AS avg_answer_time_sec_post, pre.avg_answer_time_sec AS avg_answer_time_sec_pre,
    post.final_score AS final_score_post, pre.final_score AS final_score_pre,
    post.num_correct AS num_correct_post, pre.num_correct AS num_correct_pre,
    post.pct_correct AS pct_correct_post, pre.pct_correct AS pct_correct_pre,
    post.total_questions AS total_questions_post, pre.total_questions AS total_questions_pre,
    post.final_score - pre.final_score AS score_change,
    if(post.final_score > pre.final_score, 1, 0) AS improved_flag,
    round_even(pre.percentile * 100, 0) / 100 AS percentile_before,
    round_even(post.percentile * 100, 0) / 100 AS percentile_after,
    if(pre.final_score >= 6000, 1, 0) AS meets_target_before,
    if(post.final_score >= 6000, 1, 0) AS meets_target_after
FROM (SELECT * FROM attempts WHERE timepoint = 'pre') AS pre
FULL JOIN (SELECT * FROM attempts WHERE timepoint = 'post') AS post USING (player, session, session_name)
