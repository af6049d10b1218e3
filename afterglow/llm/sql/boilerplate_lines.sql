WITH lines AS (
    SELECT *, trim(line, E' \t\n\r' || chr(11) || chr(12)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, E'\n') AS parts FROM documents)
    )
), marked AS (
    SELECT *, trimmed <> '' AND count(DISTINCT [source]) OVER (PARTITION BY trimmed) >= 10 AS removed FROM lines
)
SELECT doc_id,
    if(any_value(text) IS NULL, NULL, coalesce(string_agg(line, E'\n' ORDER BY place) FILTER (NOT removed), '')) AS text,
    count(*) FILTER (removed) AS n_removed_lines
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
