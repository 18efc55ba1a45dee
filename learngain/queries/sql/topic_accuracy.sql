-- uses: normalise_responses
SELECT
    timepoint, topic,
    count(is_correct) AS n_answers,
    count(*) FILTER (is_correct) AS n_correct,
    round_even(n_correct / nullif(n_answers, 0) * 100 * 100, 0) / 100 AS pct_correct
FROM normalise_responses
GROUP BY timepoint, topic
