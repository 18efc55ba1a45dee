SELECT
    source_file,
    nullif(regexp_extract(name, 'rmf([0-9][0-9])', 1), '') AS session,
    'Training ' || session AS session_name,
    CASE WHEN contains(name, 'pre') THEN 'pre' WHEN contains(name, 'post') THEN 'post' END AS timepoint,
    session IS NOT NULL AND timepoint IS NOT NULL AS accepted,
    n_rows
FROM (
    SELECT source_file, lower(string_split(source_file, '/')[-1]) AS name, count(*) AS n_rows
    FROM sheet_rows
    GROUP BY source_file
)
