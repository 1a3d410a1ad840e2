SELECT gid, coalesce(trim(COLUMNS(* EXCLUDE (gid, geom)), $white_space), '')
FROM centerlines
