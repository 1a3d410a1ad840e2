WITH tied AS (
    SELECT n.*, c.name
    FROM near_centerlines n JOIN centerline_names c ON c.gid = centerline_gid AND c.feanme != ''
    QUALIFY distance_ft <= min(distance_ft) OVER (PARTITION BY n.gid) + 0.000001
)
SELECT gid, street, centerline_gid, name AS centerline_name, distance_ft,
    CASE WHEN name IS NOT NULL THEN street IS NOT DISTINCT FROM name END AS same_street
FROM kept_addresses
JOIN address_tags USING (gid)
LEFT JOIN (SELECT DISTINCT ON (gid) * FROM tied ORDER BY gid, centerline_gid) USING (gid)
WHERE x IS NOT NULL
