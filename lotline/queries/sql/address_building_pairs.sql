SELECT gid AS address_gid, building_gid, on_outline FROM judged_addresses JOIN positions_in_footprints USING (x, y)
