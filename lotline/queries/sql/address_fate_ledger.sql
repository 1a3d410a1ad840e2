SELECT gid, fate, building_gid FROM address_fates
