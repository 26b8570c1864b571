-- One row per CSV record, as a map from header name to text.
SELECT file_name, kind, map(string_split(header, ','), [
    CASE WHEN field NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN field END
    FOR field IN [
        CASE WHEN starts_with(written, '"') THEN replace(written[2:-2], '""', '"') ELSE written END
        FOR written IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]]) AS fields
FROM (SELECT file_name, kind, lines[1] AS header, unnest(lines[2:]) AS line FROM loaded_files)
