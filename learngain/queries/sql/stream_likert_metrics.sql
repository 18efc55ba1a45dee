-- uses: match_keyword_groups
SELECT
    session, timepoint, group_id,
    count(*) AS n_ratings,
    round_even(sum(likert_score) / count(*) * 100, 0) / 100 AS avg_rating,
    round_even(count(*) FILTER (likert_score >= 3) / count(*) * 100 * 100, 0) / 100 AS pct_agree
FROM normalise_responses
JOIN match_keyword_groups USING (question)
WHERE likert_score IS NOT NULL
GROUP BY session, timepoint, group_id
