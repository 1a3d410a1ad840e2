WITH tied AS (
    SELECT a.gid, street, addr_numbe, centerline_gid,
        CASE WHEN regexp_full_match(block_num, '[0-9]{1,9}') THEN block_num::BIGINT END AS block_number
    FROM kept_addresses a
    JOIN address_tags USING (gid)
    JOIN near_centerlines USING (gid)
    JOIN centerline_names c ON c.gid = centerline_gid AND c.name = street
    QUALIFY distance_ft <= min(distance_ft) OVER (PARTITION BY a.gid) + 0.000001
)
SELECT * FROM (SELECT DISTINCT ON (gid) * FROM tied ORDER BY gid, centerline_gid)
WHERE addr_numbe > 0 AND addr_numbe // 100 * 100 != block_number
