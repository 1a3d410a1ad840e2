SELECT building_gid, address_gid, addr_numbe, addr_frac, st_dir, st_name, st_type, zip_code
FROM tenancies JOIN raw_addresses ON gid = address_gid
WHERE taken
