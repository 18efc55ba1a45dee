-- uses: tag_exports score_answers parse_numbers classify_topics
SELECT
    source_file, source_row, player, role, team, experience, session, session_name, timepoint,
    question_number, topic, question, outcome, is_correct, n.score_points, n.total_score, n.answer_time_sec,
    answer, likert_score, intended_application, open_text, planned_change
FROM sheet_rows
JOIN tag_exports USING (source_file)
JOIN score_answers USING (source_file, source_row)
JOIN parse_numbers AS n USING (source_file, source_row)
JOIN classify_topics USING (source_file, source_row)
WHERE accepted
