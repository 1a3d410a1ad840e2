SELECT n.rule_set, s.*, concat_ws(' ', d.target_text, nullif(n.fixed_name, ''), t.target_text) AS street
FROM (
    SELECT st_dir, st_name, st_type FROM address_texts UNION SELECT dirpre, feanme, featype FROM centerline_texts
) s
JOIN proper_names n ON n.raw_name = s.st_name
LEFT JOIN tag_rules d ON d.rule_set = n.rule_set AND d.rule_kind = 'direction' AND d.source_text = s.st_dir
LEFT JOIN tag_rules t ON t.rule_set = n.rule_set AND t.rule_kind = 'street_type' AND t.source_text = s.st_type
