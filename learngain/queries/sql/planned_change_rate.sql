-- uses: normalise_responses
SELECT
    count(*) AS n_rows,
    count(*) FILTER (regexp_matches(planned_change, '[^\p{Z}\t-\r\x85]')) AS n_planned,
    round_even(n_planned / nullif(n_rows, 0) * 100 * 100, 0) / 100 AS pct_planned
FROM normalise_responses
WHERE timepoint = 'post' AND contains(lower(question), 'improve') AND planned_change IS NOT NULL
