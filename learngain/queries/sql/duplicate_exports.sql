WITH files AS (
    SELECT source_file, count(*) AS n_rows, list(row(
        source_row, has_outcome, player, role, team, experience, question_label, question, answer, outcome,
        score_points, total_score, answer_time_sec, intended_application, open_text, planned_change
    ) ORDER BY source_row) AS content
    FROM sheet_rows
    GROUP BY source_file
)
SELECT source_file, min(source_file) OVER copies AS first_file, count(*) OVER copies AS n_copies, n_rows
FROM files
WINDOW copies AS (PARTITION BY content)
QUALIFY n_copies > 1
