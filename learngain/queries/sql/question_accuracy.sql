-- uses: normalise_responses
SELECT
    question,
    count(*) AS n_answers,
    count(*) FILTER (is_correct) AS n_correct,
    n_correct / n_answers * 100 AS pct_correct
FROM normalise_responses
WHERE question IS NOT NULL AND is_correct IS NOT NULL
GROUP BY question
