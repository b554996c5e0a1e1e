-- Every document without the lines that ten or more sources share.
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines
), spread AS (
    SELECT core, core != '' AND count(DISTINCT [source]) >= 10 AS is_boilerplate
    FROM trimmed GROUP BY core
), cleaned AS (
    SELECT doc_id, count(*) FILTER (is_boilerplate) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '')
               AS kept
    FROM trimmed JOIN spread USING (core) GROUP BY doc_id
)
SELECT doc_id, kept AS text, length(kept) AS n_chars, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
