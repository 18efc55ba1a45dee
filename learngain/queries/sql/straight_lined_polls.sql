-- uses: normalise_responses
SELECT
    session, timepoint,
    count(DISTINCT player) AS n_attempts,
    count(DISTINCT player) FILTER (n_different = 1) AS n_straight_lined,
    avg(likert_score) AS avg_rating,
    avg(likert_score) FILTER (n_different > 1) AS avg_rating_of_others
FROM (
    SELECT player, session, timepoint, likert_score, count(DISTINCT likert_score) OVER attempt AS n_different
    FROM normalise_responses
    WHERE player IS NOT NULL
    WINDOW attempt AS (PARTITION BY player, session, timepoint)
    QUALIFY count(likert_score) OVER attempt >= 5
)
GROUP BY session, timepoint
