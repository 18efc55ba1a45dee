-- uses: normalise_responses
WITH rated AS (
    SELECT player, timepoint, likert_score
    FROM normalise_responses
    WHERE likert_score IS NOT NULL AND contains(lower(question), 'role')
)
SELECT
    count(*) AS n_pairs,
    count(*) FILTER (post.likert_score > pre.likert_score) AS n_improved,
    round_even(n_improved / nullif(n_pairs, 0) * 100 * 100, 0) / 100 AS pct_improved
FROM rated AS pre
JOIN rated AS post ON pre.player IS NOT DISTINCT FROM post.player
WHERE pre.timepoint = 'pre' AND post.timepoint = 'post'
