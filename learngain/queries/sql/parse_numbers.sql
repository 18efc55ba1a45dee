SELECT
    source_file,
    source_row,
    try_cast(regexp_extract(question_label, '[0-9]+') AS BIGINT) AS question_number,
    numbers[1] AS score_points,
    numbers[2] AS total_score,
    numbers[3] AS answer_time_sec
FROM (
    SELECT *, [
        CASE
            WHEN regexp_full_match(cell, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END
        FOR cell IN [score_points, total_score, answer_time_sec]
    ] AS numbers
    FROM sheet_rows
)
