SELECT housenumber, street, coalesce(postcode, '') AS postcode, count() AS points, count(DISTINCT (x, y)) AS positions,
    min(gid) AS first_gid, sqrt((max(x) - min(x)) ** 2 + (max(y) - min(y)) ** 2) AS spread_ft
FROM kept_addresses JOIN address_tags USING (gid)
WHERE x IS NOT NULL AND housenumber IS NOT NULL AND street IS NOT NULL
GROUP BY ALL
HAVING positions > 1
