SELECT st_name, st_name[:2] AS prefix, count() AS addresses, cased_name, fixed_name, cased_name != fixed_name AS covered
FROM address_texts JOIN proper_names ON raw_name = st_name AND rule_set = 'import'
WHERE st_name LIKE 'MC%' OR st_name LIKE 'ST %'
GROUP BY ALL
