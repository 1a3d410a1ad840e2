SELECT gid, street
FROM kept_addresses JOIN address_tags USING (gid)
WHERE street NOT IN (SELECT name FROM centerline_names)
