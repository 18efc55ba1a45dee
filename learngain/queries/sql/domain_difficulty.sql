-- uses: normalise_responses
SELECT row_number() OVER (ORDER BY pct_correct, topic)::INT AS position, *
FROM (
    SELECT
        topic,
        count(*) AS n_answers,
        round_even(count(*) FILTER (is_correct) / count(*) * 100 * 100, 0) / 100 AS pct_correct
    FROM normalise_responses
    WHERE is_correct IS NOT NULL
    GROUP BY topic
)
