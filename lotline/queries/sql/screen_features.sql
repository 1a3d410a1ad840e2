SELECT feature_id, layer,
    CASE
        WHEN geom IS NULL THEN 'no_geometry'
        WHEN geom.kind NOT SIMILAR TO '(Multi)?(Point|LineString|Polygon)|GeometryCollection' THEN 'unknown_kind'
        WHEN len(geom.pieces) = 0 THEN 'empty'
        ELSE 'kept'
    END AS verdict
FROM layer_features
