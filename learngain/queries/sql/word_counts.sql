-- uses: normalise_responses
SELECT word, count(*) AS count
FROM (
    SELECT unnest(regexp_extract_all(
        regexp_replace(lower(open_text), '[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]', '', 'g'), '[\p{L}\p{N}_]+'
    )) AS word
    FROM normalise_responses
)
WHERE word NOT IN (
    'the', 'and', 'a', 'an', 'of', 'to', 'in', 'is', 'was', 'were', 'be', 'been', 'for', 'on', 'with', 'at', 'by',
    'from', 'will', 'would', 'could', 'should', 'it', 'its', 'that', 'this', 'these', 'those', 'as', 'per'
)
GROUP BY word
