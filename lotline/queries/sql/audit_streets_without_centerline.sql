SELECT gid, street, count() OVER (PARTITION BY street) AS street_addresses FROM unmatched_addresses
