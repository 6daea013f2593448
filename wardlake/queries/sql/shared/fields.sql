-- Every top-level field of `objects`, with its JSON type and its text.
SELECT
    file_path, line_no, name,
    json_type(event, '$."' || name || '"') AS kind,
    json_extract_string(event, '$."' || name || '"') AS text
FROM (SELECT *, unnest(list_distinct(json_keys(event))) AS name FROM objects)
