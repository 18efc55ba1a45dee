-- uses: normalise_responses
SELECT group_id, question, n_responses, n_ratings
FROM (SELECT question, count(*) AS n_responses, count(likert_score) AS n_ratings FROM normalise_responses GROUP BY ALL)
JOIN (VALUES
    ('role_clarity', 'role|responsibilities'),
    ('confidence_1', 'map security|privacy requirements|nist 800‑53'),
    ('confidence_2', 'detail/describe the key rmf roles|authorizing official'),
    ('confidence_3', 'compose each section|system description'),
    ('practical', 'improve'),
    ('usefulness', 'useful'),
    ('new_learning', 'learned something new|new information'),
    ('recommendation', 'recommend')
) AS known(group_id, keywords) ON regexp_matches(lower(question), keywords)
