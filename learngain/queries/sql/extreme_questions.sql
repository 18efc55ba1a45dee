-- uses: question_accuracy_by_test
SELECT session, timepoint, kind, question, round_even(pct_correct * 100, 0) / 100 AS pct_correct
FROM (
    SELECT 'hardest' AS kind, * FROM question_accuracy_by_test
    QUALIFY row_number() OVER (PARTITION BY session, timepoint ORDER BY pct_correct, question) = 1
    UNION ALL
    SELECT 'easiest' AS kind, * FROM question_accuracy_by_test
    QUALIFY row_number() OVER (PARTITION BY session, timepoint ORDER BY pct_correct DESC, question) = 1
)
