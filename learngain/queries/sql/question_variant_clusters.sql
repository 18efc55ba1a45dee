-- uses: similar_questions
WITH RECURSIVE questions AS (
    SELECT question, count(*) AS n_responses, count(is_correct) AS n_answers, count(*) FILTER (is_correct) AS n_correct
    FROM normalise_responses
    WHERE question IS NOT NULL
    GROUP BY question
),
links AS MATERIALIZED (
    SELECT unnest([text_a, text_b]) AS here, unnest([text_b, text_a]) AS there FROM similar_questions
),
reachable(question, text) AS (
    SELECT question, lower(question) FROM questions
    UNION
    SELECT question, there FROM reachable JOIN links ON text = here
)
SELECT
    question,
    first(question) OVER (PARTITION BY first_text ORDER BY n_responses DESC, question) AS main_question,
    count(*) OVER variants AS n_variants,
    round_even(sum(n_correct) OVER variants / nullif(sum(n_answers) OVER variants, 0) * 100 * 100, 0) / 100
        AS pct_correct
FROM questions
JOIN (SELECT question, min(text) AS first_text FROM reachable GROUP BY question) USING (question)
WINDOW variants AS (PARTITION BY first_text)
