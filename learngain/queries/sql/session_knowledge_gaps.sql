-- uses: question_accuracy_by_test
WITH polls AS (SELECT question FROM normalise_responses GROUP BY question HAVING count(likert_score) / count(*) > 0.5)
SELECT
    session,
    row_number() OVER (PARTITION BY session ORDER BY post.pct_correct, question)::INT AS position,
    question,
    post.n_answers,
    round_even(pre.pct_correct * 100, 0) / 100 AS pct_correct_before,
    round_even(post.pct_correct * 100, 0) / 100 AS pct_correct_after
FROM (SELECT * FROM question_accuracy_by_test WHERE timepoint = 'post' AND n_answers >= 10) AS post
LEFT JOIN (SELECT * FROM question_accuracy_by_test WHERE timepoint = 'pre') AS pre USING (session, question)
ANTI JOIN polls USING (question)
QUALIFY position <= 5
