-- Each name is consumed from the left: by the longest fix that matches there, else by one character.
WITH RECURSIVE names AS (
    SELECT st_name AS raw_name FROM address_texts UNION SELECT feanme FROM centerline_texts
), cased AS (
    SELECT raw_name, coalesce(array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN regexp_split_to_array(raw_name, '[' || $white_space || ']+')],
        ' '), '') AS cased_name
    FROM names
), fixes AS (
    SELECT rule_set,
        list({source: source_text, target: target_text} ORDER BY length(source_text) DESC)
            FILTER (rule_kind = 'name_fix') AS fixes
    FROM tag_rules GROUP BY rule_set
), steps AS (
    SELECT rule_set, raw_name, cased_name, '' AS fixed_name, cased_name AS rest FROM cased, fixes
    UNION ALL
    SELECT rule_set, raw_name, cased_name,
        fixed_name || coalesce(fix.target, rest[1]), rest[coalesce(length(fix.source), 1) + 1:]
    FROM (
        SELECT *, [f FOR f IN fixes.fixes IF starts_with(rest, f.source)][1] AS fix
        FROM steps JOIN fixes USING (rule_set)
        WHERE rest != ''
    )
)
SELECT * EXCLUDE (rest) FROM steps WHERE rest = ''
