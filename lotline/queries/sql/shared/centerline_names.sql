SELECT c.gid, c.feanme, c.block_num, concat_ws(' ', nullif(s.street, ''), d.target_text) AS name
FROM centerline_texts c
JOIN street_names s ON s.rule_set = 'import' AND s.st_dir = c.dirpre AND s.st_name = c.feanme AND s.st_type = c.featype
LEFT JOIN tag_rules d ON d.rule_set = 'import' AND d.rule_kind = 'direction' AND d.source_text = c.dirsuf
