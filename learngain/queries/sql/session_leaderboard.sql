-- uses: wide_summary_report
SELECT session, board, player, rank() OVER (PARTITION BY session, board ORDER BY points DESC)::INT AS place, points
FROM (
    SELECT session, player, 'score' AS board, final_score_post AS points FROM wide_summary_report
    UNION ALL
    SELECT session, player, 'gain', score_change FROM wide_summary_report
)
WHERE points IS NOT NULL
QUALIFY place <= 10
