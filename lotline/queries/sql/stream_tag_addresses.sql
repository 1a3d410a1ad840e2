SELECT gid, housenumber, street, postcode, lon, lat
FROM kept_addresses JOIN address_tags USING (gid) LEFT JOIN projected_positions USING (x, y)
