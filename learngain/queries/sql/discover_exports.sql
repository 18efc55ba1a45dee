SELECT source_file, string_split(name, '.')[-1] AS extension, size_bytes
FROM (SELECT source_file, size_bytes, lower(string_split(source_file, '/')[-1]) AS name FROM export_files)
WHERE (name LIKE '%.xlsx' OR name LIKE '%.xls') AND contains(name, 'kahoot') AND NOT starts_with(name, '~$')
