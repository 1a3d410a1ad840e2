SELECT gid, fate AS dataset, max(gid) OVER stack AS winner_gid, count() OVER stack AS stack_size,
    housenumber, street, postcode,
    [housenumber, street, postcode] IS NOT DISTINCT FROM arg_max([housenumber, street, postcode], gid) OVER stack
        AS same_tags
FROM address_fates JOIN address_tags USING (gid)
WHERE fate IN ('shared_addresses', 'empty_lot', 'for_existing') AND x IS NOT NULL
WINDOW stack AS (PARTITION BY fate, x, y)
QUALIFY gid != winner_gid
