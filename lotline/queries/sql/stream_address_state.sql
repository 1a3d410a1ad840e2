SELECT gid, count(DISTINCT edit_id) OVER (PARTITION BY gid) AS edits, edit_id AS last_edit_id,
    make_timestamp(epoch_us(edited_at)) AS edited_at, edit_kind = 'delete' AS deleted, addr_numbe, st_name, zip_code,
    geom.pieces[1].rings[1][1].x AS x, geom.pieces[1].rings[1][1].y AS y
FROM address_edits e
QUALIFY row_number() OVER (PARTITION BY gid ORDER BY e.edited_at DESC, edit_id DESC) = 1
