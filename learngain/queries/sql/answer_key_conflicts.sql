-- uses: normalise_responses
WITH polls AS (SELECT question FROM normalise_responses GROUP BY question HAVING count(likert_score) / count(*) > 0.5),
file_keys AS (
    SELECT question, answer, source_file, avg(is_correct::INT) > 0.5 AS marked_right, count(is_correct) AS n_answers
    FROM normalise_responses
    ANTI JOIN polls USING (question)
    WHERE question IS NOT NULL AND answer IS NOT NULL AND lower(outcome) IN ('correct', 'incorrect')
    GROUP BY question, answer, source_file
    HAVING avg(is_correct::INT) != 0.5
)
SELECT
    *,
    count(*) OVER (PARTITION BY question, answer, marked_right) AS n_files_alike,
    count(*) OVER (PARTITION BY question, answer) - n_files_alike AS n_files_unlike
FROM file_keys
QUALIFY n_files_alike <= n_files_unlike
