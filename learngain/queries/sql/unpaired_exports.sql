-- uses: tag_exports
WITH files AS (
    SELECT
        *,
        regexp_extract(source_file, '(?s)^(.*)/', 1) AS folder,
        lower(regexp_extract(source_file, '[^/]*$')) AS name
    FROM tag_exports
),
classes AS (
    SELECT
        folder, session,
        if(min(timepoint) = 'pre', 'post', 'pre') AS missing,
        count(DISTINCT source_file) AS n_files,
        count(DISTINCT player) AS n_players
    FROM files JOIN sheet_rows USING (source_file)
    WHERE accepted
    GROUP BY folder, session
    HAVING count(DISTINCT timepoint) = 1
)
SELECT classes.*, count(source_file) AS n_suspects, min(source_file) AS first_suspect
FROM classes
LEFT JOIN (SELECT * FROM files WHERE NOT accepted OR contains(name, 'pre') AND contains(name, 'post')) AS suspect
    ON suspect.folder = classes.folder AND coalesce(suspect.session, classes.session) = classes.session
GROUP BY ALL
