-- uses: normalise_responses
SELECT 'quiz' AS origin, * FROM normalise_responses
UNION ALL BY NAME
SELECT
    'survey' AS origin,
    source_file, source_row, player::VARCHAR AS player, team, question, answer, open_text, planned_change,
    regexp_extract(name, 'rmf([0-9][0-9])', 1) AS session,
    'Training ' || session AS session_name,
    if(contains(name, 'pre'), 'pre', 'post') AS timepoint,
    list_position(['strongly disagree', 'disagree', 'agree', 'strongly agree'], lower(answer)) AS likert_score,
    CASE
        WHEN contains(lower(question), 'security categorization') THEN 'Security Categorization'
        WHEN contains(lower(question), 'rmf roles') THEN 'RMF Roles'
        WHEN contains(lower(question), 'fips 199') THEN 'FIPS‑199'
        WHEN contains(lower(question), 'system description') THEN 'System Description'
        ELSE 'Other'
    END AS topic
FROM (SELECT *, lower(string_split(source_file, '/')[-1]) AS name FROM survey_rows)
WHERE regexp_matches(name, 'rmf[0-9][0-9]') AND regexp_matches(name, 'pre|post')
