-- uses: normalise_responses
WITH accuracy AS (
    SELECT player, topic, timepoint, count(*) AS n_answers, count(*) FILTER (is_correct) / count(*) AS fraction
    FROM normalise_responses
    WHERE player IS NOT NULL AND is_correct IS NOT NULL
    GROUP BY player, topic, timepoint
),
weak AS (
    SELECT
        player, topic, post.n_answers,
        round_even(pre.fraction * 100 * 100, 0) / 100 AS pct_correct_before,
        round_even(post.fraction * 100 * 100, 0) / 100 AS pct_correct_after
    FROM (SELECT * FROM accuracy WHERE timepoint = 'post' AND fraction < 0.8) AS post
    LEFT JOIN (SELECT * FROM accuracy WHERE timepoint = 'pre') AS pre USING (player, topic)
)
SELECT
    player, topic,
    row_number() OVER (PARTITION BY player ORDER BY pct_correct_after, topic)::INT AS priority,
    n_answers, pct_correct_before, pct_correct_after
FROM weak
