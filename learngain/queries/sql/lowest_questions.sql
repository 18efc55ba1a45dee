-- uses: question_accuracy
SELECT position, question, round_even(pct_correct * 100, 0) / 100 AS pct_correct
FROM (SELECT *, row_number() OVER (ORDER BY pct_correct, question)::INT AS position FROM question_accuracy)
WHERE position <= 5
