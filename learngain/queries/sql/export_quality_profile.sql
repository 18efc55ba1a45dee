-- uses: score_answers parse_numbers
SELECT
    source_file,
    count(*) AS n_rows,
    count(*) FILTER (player IS NULL) AS n_no_player,
    count(*) FILTER (question IS NULL) AS n_no_question,
    count(*) FILTER (cells.score_points IS NOT NULL AND numbers.score_points IS NULL) AS n_bad_points,
    count(*) FILTER (cells.total_score IS NOT NULL AND numbers.total_score IS NULL) AS n_bad_total,
    count(*) FILTER (cells.answer_time_sec IS NOT NULL AND numbers.answer_time_sec IS NULL) AS n_bad_time,
    count(*) FILTER (NOT is_correct AND coalesce(lower(outcome), '') != 'incorrect') AS n_odd_outcome,
    count(*) FILTER (is_correct IS NULL AND likert_score IS NULL) AS n_unscored
FROM sheet_rows AS cells
JOIN score_answers USING (source_file, source_row)
JOIN parse_numbers AS numbers USING (source_file, source_row)
GROUP BY source_file
