WITH split AS (
    SELECT doc_id, text, if(text <> '', string_split(text, chr(10)), []) AS lines FROM documents
), windows AS (
    SELECT doc_id, start, lines[start:start + 2] AS content
    FROM split, unnest(range(1, len(lines) - 1)) AS starts(start)
), later AS (
    SELECT doc_id, start
    FROM windows
    WHERE regexp_matches(array_to_string(content, ''), '[^\x09-\x0D ]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), covered AS (
    SELECT doc_id, list(DISTINCT start + step) AS removed
    FROM later, range(3) AS steps(step)
    GROUP BY doc_id
), rebuilt AS (
    SELECT doc_id, text, lines,
        list_filter(lines, lambda line, i: NOT list_contains(coalesce(removed, []), i)) AS kept
    FROM split
    LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(array_to_string(kept, chr(10)), '')) AS text,
    len(lines)::INT AS n_lines, (len(lines) - len(kept))::INT AS n_removed_lines
FROM rebuilt
