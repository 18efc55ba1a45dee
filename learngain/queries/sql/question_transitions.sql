-- uses: latest_answers
SELECT
    session, question,
    count(*) FILTER (NOT pre.is_correct AND post.is_correct) AS n_learned,
    count(*) FILTER (pre.is_correct AND post.is_correct) AS n_kept,
    count(*) FILTER (pre.is_correct AND NOT post.is_correct) AS n_lost,
    count(*) FILTER (NOT pre.is_correct AND NOT post.is_correct) AS n_missed,
    round_even(n_learned / nullif(n_learned + n_missed, 0) * 100 * 100, 0) / 100 AS pct_learned
FROM latest_answers AS pre
JOIN latest_answers AS post USING (player, session, question)
WHERE pre.timepoint = 'pre' AND post.timepoint = 'post' AND pre.is_correct IS NOT NULL AND post.is_correct IS NOT NULL
GROUP BY session, question
