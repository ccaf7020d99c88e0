WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number FROM later
), runs AS (
    SELECT doc_id, min(number) AS first_line, count(*) AS n_lines
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
), removals AS (
    SELECT doc_id, sum(n_lines) AS n_removed,
           string_agg(first_line || ':' || (first_line + n_lines), ',' ORDER BY first_line) AS removed
    FROM runs GROUP BY doc_id
), remains AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS remaining
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, coalesce(remaining, '') AS text,
       CASE WHEN documents.text <> '' THEN len(string_split(documents.text, chr(10))) ELSE 0 END AS n_lines,
       coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(removed, '') AS removed
FROM documents LEFT JOIN remains USING (doc_id) LEFT JOIN removals USING (doc_id)
