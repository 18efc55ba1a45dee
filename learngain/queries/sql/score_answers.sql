SELECT
    source_file,
    source_row,
    CASE WHEN likert_score IS NULL AND has_outcome THEN coalesce(lower(outcome) = 'correct', false) END AS is_correct,
    likert_score
FROM (
    SELECT *, list_position(['strongly disagree', 'disagree', 'agree', 'strongly agree'], lower(answer)) AS likert_score
    FROM sheet_rows
)
