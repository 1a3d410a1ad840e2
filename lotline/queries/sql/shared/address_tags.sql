SELECT gid,
    CASE WHEN addr_numbe NOT IN ('', '0') THEN concat_ws(' ', addr_numbe, nullif(addr_frac, '')) END AS housenumber,
    CASE WHEN st_name != '' THEN street END AS street,
    nullif(zip_code, '') AS postcode
FROM address_texts JOIN street_names USING (st_dir, st_name, st_type)
WHERE rule_set = 'import'
