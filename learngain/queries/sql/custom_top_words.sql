-- uses: union_exports
WITH occurrences AS (
    SELECT field, unnest(regexp_extract_all(
        regexp_replace(lower(text), '[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]', '', 'g'), '[\p{L}\p{N}_]+'
    )) AS word
    FROM union_exports UNPIVOT (text FOR field IN (open_text, intended_application, planned_change))
),
counts AS (
    SELECT field, word, count(*) AS count
    FROM occurrences
    WHERE word NOT IN (SELECT lower(word) FROM stop_words)
    GROUP BY field, word
)
SELECT field, row_number() OVER (PARTITION BY field ORDER BY count DESC, word)::INT AS position, word, count
FROM counts
QUALIFY position <= 20
