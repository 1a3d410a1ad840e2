WITH RECURSIVE elements AS (
    SELECT DISTINCT kind, element_id FROM map_elements
), refs AS (
    SELECT DISTINCT m.*, e.kind IS NULL AS absent
    FROM map_members m LEFT JOIN elements e ON e.kind = member_kind AND e.element_id = member_id
), broken AS (
    SELECT parent_kind AS kind, parent_id AS element_id FROM refs WHERE absent
    UNION
    SELECT parent_kind, parent_id FROM refs JOIN broken ON kind = member_kind AND element_id = member_id
)
SELECT e.kind, e.element_id, count(seq_no) AS members, count() FILTER (absent) AS missing, count(b.kind) = 0 AS complete
FROM elements e
LEFT JOIN refs ON parent_kind = e.kind AND parent_id = e.element_id
LEFT JOIN broken b ON b.kind = e.kind AND b.element_id = e.element_id
WHERE e.kind != 'node'
GROUP BY e.kind, e.element_id
