SELECT fate AS dataset, gid, addr_numbe, addr_frac, st_dir, st_name, st_type, zip_code
FROM address_fates
WHERE fate IN ('shared_addresses', 'empty_lot', 'for_existing')
UNION ALL
SELECT if(b.gid IN (SELECT * FROM conflicting_footprints), 'conflicting_buildings', 'new_buildings'),
    b.gid, addr_numbe, addr_frac, st_dir, st_name, st_type, zip_code
FROM buildings b
LEFT JOIN tenancies t ON t.building_gid = b.gid AND t.taken
LEFT JOIN raw_addresses a ON a.gid = t.address_gid
