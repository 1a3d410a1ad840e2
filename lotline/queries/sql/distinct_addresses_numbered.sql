SELECT gid, row_number() OVER (ORDER BY gid) AS serial_id, * EXCLUDE (gid)
FROM (
    SELECT min(gid) AS gid, count() AS copies, addr_numbe, addr_frac, st_dir, st_name, st_type, zip_code, x, y
    FROM kept_addresses GROUP BY ALL
)
