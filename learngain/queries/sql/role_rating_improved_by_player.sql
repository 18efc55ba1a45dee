-- uses: normalise_responses
SELECT
    count(post - pre) AS n_players,
    count(*) FILTER (post > pre) AS n_improved,
    round_even(n_improved / nullif(n_players, 0) * 100 * 100, 0) / 100 AS pct_improved
FROM (
    SELECT
        avg(likert_score::DOUBLE) FILTER (timepoint = 'pre') AS pre,
        avg(likert_score::DOUBLE) FILTER (timepoint = 'post') AS post
    FROM normalise_responses
    WHERE player IS NOT NULL
        AND contains(lower(question), 'role')
    GROUP BY player
)
