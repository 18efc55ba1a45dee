-- uses: match_keyword_groups
SELECT count(post - pre) AS n_players, round_even(avg(post - pre) * 100, 0) / 100 AS avg_change
FROM (
    SELECT
        avg(likert_score::DOUBLE) FILTER (timepoint = 'pre') AS pre,
        avg(likert_score::DOUBLE) FILTER (timepoint = 'post') AS post
    FROM normalise_responses
    WHERE player IS NOT NULL
        AND question IN (SELECT question FROM match_keyword_groups WHERE starts_with(group_id, 'confidence'))
    GROUP BY player
)
