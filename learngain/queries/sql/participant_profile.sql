-- uses: normalise_responses
SELECT
    player, session, session_name, timepoint,
    max(total_score) AS final_score,
    avg(likert_score) FILTER (contains(lower(question), 'role')) AS role_clarity,
    avg(likert_score) FILTER (
        regexp_matches(lower(question), 'confidence|map security|rmf roles|system description')
    ) AS confidence,
    avg(likert_score) FILTER (contains(lower(question), 'improve')) AS practical,
    avg(likert_score) FILTER (contains(lower(question), 'useful')) AS usefulness,
    avg(likert_score) FILTER (contains(lower(question), 'learned something new')) AS new_learning,
    avg(likert_score) FILTER (contains(lower(question), 'recommend')) AS recommendation,
    any_value(intended_application ORDER BY source_file, source_row) AS intended_application,
    any_value(open_text ORDER BY source_file, source_row) AS open_text
FROM normalise_responses
WHERE player IS NOT NULL
GROUP BY player, session, session_name, timepoint
