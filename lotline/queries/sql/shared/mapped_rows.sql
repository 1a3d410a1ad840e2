SELECT row_number() OVER () AS row_id, *,
    coalesce(building != '', false) AS is_building, coalesce(housenumber != '', false) AS numbered
FROM mapped_polygons
