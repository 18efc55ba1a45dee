-- uses: normalise_responses
WITH kept AS (
    SELECT source_file, source_row, player, question_number, score_points, total_score
    FROM normalise_responses
    WHERE player IS NOT NULL AND question_number IS NOT NULL AND score_points IS NOT NULL AND total_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file, player, question_number ORDER BY source_row) = 1
)
SELECT
    own.source_file, own.source_row, own.player, own.question_number, own.total_score,
    own.score_points + if(own.question_number = 1, 0, earlier.total_score) AS expected_total
FROM kept AS own
LEFT JOIN kept AS earlier
    ON earlier.source_file = own.source_file
    AND earlier.player = own.player
    AND earlier.question_number = own.question_number - 1
WHERE abs(own.total_score - expected_total) > 0.5
