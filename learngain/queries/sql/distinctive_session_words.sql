-- uses: word_counts
WITH occurrences AS (
    SELECT session, unnest(regexp_extract_all(
        regexp_replace(lower(open_text), '[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]', '', 'g'), '[\p{L}\p{N}_]+'
    )) AS word
    FROM normalise_responses
),
counts AS (SELECT session, word, count(*) AS count FROM occurrences SEMI JOIN word_counts USING (word) GROUP BY ALL),
weighted AS (
    SELECT *, round(count * ln(n_sessions / n_using), 6) AS weight
    FROM counts
    JOIN (SELECT word, count(*) AS n_using FROM counts GROUP BY word) USING (word)
    JOIN (SELECT count(DISTINCT session) AS n_sessions FROM counts) ON n_using < n_sessions
)
SELECT
    session,
    row_number() OVER (PARTITION BY session ORDER BY weight DESC, word)::INT AS position,
    word, count, weight
FROM weighted
QUALIFY position <= 10
