SELECT feature_id, layer, pair.k AS tag_key, coalesce(trim(pair.v, $white_space), '') AS tag_value
FROM (SELECT feature_id, layer, unnest(attrs) AS pair FROM layer_features)
