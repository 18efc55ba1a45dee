-- uses: normalise_responses
WITH polls AS (SELECT question FROM normalise_responses GROUP BY question HAVING count(likert_score) / count(*) > 0.5)
SELECT
    coalesce(lower(answer), '(blank)') AS answer_text,
    count(*) AS n_responses,
    count(DISTINCT question) AS n_questions,
    count(*) FILTER (is_correct) AS n_counted_right,
    count(*) FILTER (NOT is_correct) AS n_counted_wrong
FROM normalise_responses
JOIN polls USING (question)
WHERE likert_score IS NULL
GROUP BY answer_text
