-- The decoded, numbered lines of each raw file.
WITH files AS (SELECT *, try(decode(file_bytes)) AS utf_8 FROM listing_files),
decoded AS (
    SELECT file_path, 'UTF-8' AS charset, regexp_replace(utf_8, '^\x{FEFF}', '') AS text
    FROM files
    WHERE utf_8 IS NOT NULL
    UNION ALL
    SELECT file_path, 'ISO-8859-1', array_to_string(list_transform(
               regexp_extract_all(hex(file_bytes), '..'), lambda byte: chr(('0x' || byte)::INTEGER)
           ), '')
    FROM files
    WHERE utf_8 IS NULL
),
pieces AS (
    SELECT file_path, charset, regexp_split_to_array(text, '\r\n|\n|\r') AS lines FROM decoded
),
numbered AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line, charset,
           len(lines) AS last_no
    FROM pieces
)
SELECT file_path, line_no, line, charset FROM numbered WHERE line_no < last_no OR line <> ''
