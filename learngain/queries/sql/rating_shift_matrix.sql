-- uses: latest_answers match_keyword_groups
WITH shifts AS (
    SELECT group_id, pre.likert_score AS rating_before, post.likert_score AS rating_after, count(*) AS n_pairs
    FROM latest_answers AS pre
    JOIN latest_answers AS post USING (player, session, question)
    JOIN match_keyword_groups USING (question)
    WHERE pre.timepoint = 'pre' AND post.timepoint = 'post' AND rating_before IS NOT NULL AND rating_after IS NOT NULL
    GROUP BY ALL
)
SELECT *, round_even(n_pairs / sum(n_pairs) OVER same_start * 100 * 100, 0) / 100 AS pct_of_before
FROM shifts
WINDOW same_start AS (PARTITION BY group_id, rating_before)
