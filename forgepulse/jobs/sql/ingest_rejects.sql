SELECT file_name, line,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN document IS NULL THEN 'malformed'
            WHEN stamp IS NULL THEN 'undated' ELSE 'bad_date' END AS reason
FROM parsed_lines
WHERE created_at IS NULL
