SELECT gid, coalesce(trim(COLUMNS('addr_numbe|addr_frac|st_.*|zip_code')::VARCHAR, $white_space), '')
FROM raw_addresses
