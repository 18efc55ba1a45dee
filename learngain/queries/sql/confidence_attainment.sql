-- uses: confidence_target
SELECT
    target,
    count(post) AS n_players,
    round_even(count(*) FILTER (post >= target) / nullif(count(post), 0) * 100 * 100, 0) / 100 AS pct_meeting_target
FROM confidence_target
LEFT JOIN (
    SELECT
        avg(likert_score::DOUBLE) FILTER (timepoint = 'pre') AS pre,
        avg(likert_score::DOUBLE) FILTER (timepoint = 'post') AS post
    FROM normalise_responses
    WHERE player IS NOT NULL
        AND question IN (SELECT question FROM match_keyword_groups WHERE starts_with(group_id, 'confidence'))
    GROUP BY player
) ON true
GROUP BY target
