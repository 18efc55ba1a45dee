-- uses: normalise_responses
-- DuckDB measures edit distance in bytes, so each pair is first rewritten in a one-byte alphabet of its own.
WITH texts AS (SELECT DISTINCT lower(question) AS text FROM normalise_responses WHERE question IS NOT NULL),
pairs AS (
    SELECT a.text AS text_a, b.text AS text_b, list_distinct(string_split(a.text || b.text, '')) AS alphabet
    FROM texts AS a
    JOIN texts AS b ON a.text < b.text
    WHERE CASE WHEN abs(length(a.text) - length(b.text)) <= 2 THEN levenshtein(a.text, b.text) <= 8 END
),
coded AS (
    SELECT *, array_to_string(alphabet, '') AS wide, array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS narrow
    FROM pairs
)
SELECT text_a, text_b, levenshtein(translate(text_a, wide, narrow), translate(text_b, wide, narrow))::INT AS distance
FROM coded
WHERE distance <= 2
