SELECT a.gid AS address_gid, osm_id, t.housenumber AS city_number, min(m.housenumber) AS mapped_number,
    coalesce(list_contains(
        [trim(entry, $white_space) FOR entry IN string_split(lower(min(m.housenumber)), ';')], lower(t.housenumber)
    ), false) AS agrees
FROM address_fates a JOIN address_tags t USING (gid) JOIN map_meetings m USING (x, y)
WHERE fate = 'already_addressed' AND is_building AND numbered
GROUP BY a.gid, osm_id, t.housenumber
