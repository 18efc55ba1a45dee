-- uses: normalise_responses
SELECT
    question,
    count(*) AS n_answers,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS discrimination
FROM (
    SELECT question, x, (sum(x) OVER attempt - x) / (count(*) OVER attempt - 1) AS y
    FROM (SELECT *, is_correct::INT AS x FROM normalise_responses)
    WHERE player IS NOT NULL AND x IS NOT NULL
    WINDOW attempt AS (PARTITION BY player, session, timepoint)
    QUALIFY count(*) OVER attempt > 1
)
WHERE question IS NOT NULL
GROUP BY question
