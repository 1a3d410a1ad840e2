WITH constants AS (
    SELECT map(list(source_text), list(target_text)) AS tags
    FROM tag_rules WHERE rule_set = 'import' AND rule_kind = 'constant'
)
SELECT a.*, tags['addr:city'] AS city, tags['addr:state'] AS state, tags['addr:country'] AS country
FROM address_tags a LEFT JOIN constants ON a.street IS NOT NULL
