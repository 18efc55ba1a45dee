-- uses: match_keyword_groups
SELECT question, count(*) AS n_ratings, count(DISTINCT session) AS n_sessions, avg(likert_score) AS avg_rating
FROM normalise_responses
ANTI JOIN match_keyword_groups USING (question)
WHERE question IS NOT NULL AND likert_score IS NOT NULL
GROUP BY question
