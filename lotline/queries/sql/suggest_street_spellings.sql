-- DuckDB's levenshtein counts bytes, so each character beyond ASCII first becomes a control character.
WITH streets AS (
    SELECT street, count() AS addresses FROM unmatched_addresses GROUP BY street
), pairs AS (
    SELECT street, name, list_distinct(regexp_extract_all(street || name, '[^\x00-\x7f]')) AS wide,
        coalesce(array_to_string(wide, ''), '') AS before,
        coalesce(array_to_string([chr(i::INT) FOR i IN range(1, len(wide) + 1)], ''), '') AS after,
        levenshtein(translate(street, before, after), translate(name, before, after))::INT AS edits
    FROM streets
    JOIN (SELECT DISTINCT name FROM centerline_names WHERE name != '') ON abs(length(street) - length(name)) <= 2
)
SELECT street, addresses, count(name) AS candidates, first(name ORDER BY edits, name) AS suggestion, min(edits) AS edits
FROM streets LEFT JOIN (SELECT * FROM pairs WHERE edits <= 2) USING (street)
GROUP BY street, addresses
