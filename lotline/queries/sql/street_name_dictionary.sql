WITH uses AS (
    SELECT st_dir, st_name, st_type, count() FILTER (is_address) AS addresses, count() - addresses AS segments
    FROM (
        SELECT st_dir, st_name, st_type, true AS is_address FROM address_texts
        UNION ALL SELECT dirpre, feanme, featype, false FROM centerline_texts
    )
    WHERE st_name != ''
    GROUP BY st_dir, st_name, st_type
)
SELECT st_dir AS raw_dir, st_name AS raw_name, st_type AS raw_type, addresses, segments,
    min(street) FILTER (rule_set = 'import') AS import_name,
    min(street) FILTER (rule_set = 'standalone') AS standalone_name,
    min(street) FILTER (rule_set = 'centerline') AS centerline_name,
    count(DISTINCT street) > 1 AS differs
FROM uses JOIN street_names USING (st_dir, st_name, st_type)
GROUP BY ALL
