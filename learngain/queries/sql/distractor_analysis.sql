-- uses: normalise_responses
SELECT
    question, answer,
    row_number() OVER (PARTITION BY question ORDER BY count(*) DESC, answer)::INT AS position,
    count(*) FILTER (timepoint = 'pre') AS n_before,
    count(*) FILTER (timepoint = 'post') AS n_after,
    round_even(count(*) / sum(count(*)) OVER (PARTITION BY question) * 100 * 100, 0) / 100 AS pct_of_wrong
FROM normalise_responses
WHERE NOT is_correct AND question IS NOT NULL AND answer IS NOT NULL
GROUP BY question, answer
