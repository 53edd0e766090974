-- Every CSV line with its unquoted fields, and whether it is skipped or fits the layout of its kind.
WITH layouts(file_kind, types) AS (VALUES
    ('train', ['id', 'id', 'day', 'decimal', 'flag']),
    ('test', ['id', 'id', 'day', 'flag']),
    ('stores', ['id', 'text', 'count']),
    ('features', ['id', 'day'] || ['decimal' FOR covariate IN range(9)] || ['flag'])
),
cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS tokens,
        list_transform(
            [CASE WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"') ELSE token END FOR token IN tokens],
            lambda field: nullif(nullif(field, ''), 'NA')
        ) AS fields
    FROM csv_lines LEFT JOIN layouts USING (file_kind)
)
SELECT line_id, file_name, file_kind, fields, line_no = 1 OR coalesce(line_text, '') = '' AS skipped,
    coalesce(array_to_string(tokens, ',') = line_text AND len(fields) = len(types) AND list_bool_and([
        CASE types[place]
            WHEN 'id' THEN coalesce(regexp_full_match(fields[place], '[0-9]{1,18}'), false)
            WHEN 'count' THEN coalesce(regexp_full_match(fields[place], '[0-9]{1,18}'), true)
            WHEN 'decimal' THEN coalesce(regexp_full_match(fields[place], '-?[0-9]+(\.[0-9]+)?'), true)
            WHEN 'flag' THEN coalesce(lower(fields[place]) IN ('true', 'false'), false)
            WHEN 'day' THEN coalesce(try_cast(fields[place] AS DATE)::VARCHAR = fields[place], false)
                AND length(fields[place]) = 10
            ELSE true
        END FOR place IN range(1, len(types) + 1)
    ]), false) AS accepted
FROM cut
