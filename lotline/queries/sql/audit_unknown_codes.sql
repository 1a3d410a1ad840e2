WITH codes AS (
    SELECT 'raw_addresses' AS source, 'import' AS rule_set, gid, field, code
    FROM address_texts UNPIVOT (code FOR field IN (st_dir, st_type))
    UNION ALL
    SELECT 'centerlines', 'centerline', gid, field, code
    FROM centerline_texts UNPIVOT (code FOR field IN (dirpre, dirsuf, featype))
)
SELECT source, field, code, count() AS uses, min(gid) AS first_gid
FROM codes c ANTI JOIN tag_rules r ON r.rule_set = c.rule_set AND r.source_text = code
    AND r.rule_kind = if(field LIKE '%type', 'street_type', 'direction')
WHERE code != ''
GROUP BY ALL
