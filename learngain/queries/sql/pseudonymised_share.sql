-- uses: normalise_responses
SELECT * REPLACE (left(sha256(player), 10) AS player) FROM normalise_responses
