SELECT *, count() OVER (PARTITION BY building_gid) = 1 AS taken
FROM (
    SELECT building_gid, min(gid) AS address_gid, count() AS points
    FROM kept_addresses JOIN positions_in_footprints USING (x, y) ANTI JOIN conflicting_footprints USING (building_gid)
    GROUP BY building_gid, x, y, addr_numbe, addr_frac, st_dir, st_name, st_type, zip_code
)
