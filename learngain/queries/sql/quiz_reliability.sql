-- uses: normalise_responses
WITH answers AS (
    SELECT * FROM normalise_responses WHERE is_correct IS NOT NULL AND player IS NOT NULL AND question IS NOT NULL
),
players AS (
    SELECT source_file, count(*) AS n_players, var_pop(score) AS variance, min(score) < max(score) AS varies
    FROM (SELECT source_file, player, count(DISTINCT question) FILTER (is_correct) AS score FROM answers GROUP BY ALL)
    GROUP BY source_file
),
questions AS (
    SELECT source_file, question, count(DISTINCT player) FILTER (is_correct) AS n_right FROM answers GROUP BY ALL
)
SELECT
    source_file,
    n_players,
    count(*) AS n_questions,
    CASE WHEN n_questions > 1 AND varies THEN
        n_questions / (n_questions - 1) * (1 - sum(n_right / n_players * (1 - n_right / n_players)) / variance)
    END AS reliability
FROM players
JOIN questions USING (source_file)
GROUP BY source_file, n_players, variance, varies
