WITH versions AS (
    SELECT * FROM raw_addresses UNION ALL BY NAME SELECT * FROM address_edits
)
SELECT gid, edit_id AS last_edit_id, addrpt_src, full_addr, addr_unit, addr_numbe, addr_frac, st_dir, st_name, st_type,
    zip_code, geom.pieces[1].rings[1][1].x AS x, geom.pieces[1].rings[1][1].y AS y
FROM versions
QUALIFY row_number() OVER (PARTITION BY gid ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
    AND edit_kind IS DISTINCT FROM 'delete'
