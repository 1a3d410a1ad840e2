WITH elements AS (
    SELECT *, if(kind = 'node' AND lon + lat IS NOT NULL,
        min(element_id) OVER (PARTITION BY kind, round(lon * 1e9), round(lat * 1e9)), element_id) AS new_id
    FROM (SELECT DISTINCT * FROM map_elements)
), refs AS (
    SELECT m.*, concat_ws(':', member_kind, coalesce(new_id, member_id), coalesce(member_role, '')) AS entry
    FROM (SELECT DISTINCT * FROM map_members) m LEFT JOIN elements ON kind = member_kind AND element_id = member_id
    QUALIFY parent_kind != 'way'
        OR entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY parent_kind, parent_id ORDER BY seq_no)
), lists AS (
    SELECT parent_kind AS kind, parent_id AS element_id, string_agg(entry, '|' ORDER BY seq_no) AS members
    FROM refs GROUP BY ALL
), survivors AS (
    SELECT kind, new_id AS element_id, count() - 1 AS merged,
        list_sort(arg_max(tags, elements.element_id) FILTER (len(tags) > 0)) AS pairs
    FROM elements GROUP BY kind, new_id
)
SELECT kind, element_id, merged, coalesce(members, '') AS members,
    coalesce(array_to_string([pair.k || '=' || pair.v FOR pair IN pairs], '|'), '') AS tags
FROM survivors LEFT JOIN lists USING (kind, element_id)
