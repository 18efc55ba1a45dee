-- uses: normalise_responses
SELECT
    player,
    name_key,
    first(player) OVER (PARTITION BY name_key ORDER BY n_responses DESC, player) AS main_spelling,
    n_responses
FROM (
    SELECT
        player,
        trim(regexp_replace(lower(player), '[\p{Z}\t-\r\x85]+', ' ', 'g')) AS name_key,
        count(*) AS n_responses
    FROM normalise_responses
    GROUP BY player
)
WHERE name_key != ''
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
