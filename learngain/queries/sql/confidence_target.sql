-- uses: match_keyword_groups
SELECT count(likert_score) AS n_ratings, avg(likert_score) AS avg_rating, ceil(avg(likert_score) * 2) / 2 AS target
FROM normalise_responses
JOIN match_keyword_groups USING (question)
WHERE timepoint = 'post' AND starts_with(group_id, 'confidence')
