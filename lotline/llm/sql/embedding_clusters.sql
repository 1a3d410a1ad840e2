-- Ten iterations of k-means in whole numbers, measuring every vector against every centroid.
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
seeds AS (
    SELECT sha256('3:' || vec_id) AS lot, vector FROM vectors ORDER BY lot LIMIT 8
),
history AS (
    SELECT 0 AS iteration, (row_number() OVER (ORDER BY lot) - 1)::INT AS cluster, vector AS centroid FROM seeds
    UNION ALL
    (
        WITH nearest AS (
            SELECT
                any_value(vector) AS vector,
                arg_min(
                    cluster,
                    [list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i]))), cluster]
                ) AS cluster
            FROM vectors, history
            GROUP BY vec_id
        ),
        components AS (
            SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS mean
            FROM nearest, generate_series(1, 64) AS dimensions(i)
            GROUP BY cluster, i
        ),
        means AS (
            SELECT cluster, list(mean ORDER BY i) AS mean FROM components GROUP BY cluster
        )
        SELECT iteration + 1, cluster, coalesce(mean, centroid)
        FROM history LEFT JOIN means USING (cluster)
        WHERE iteration < 10
    )
),
members AS (
    SELECT
        vec_id,
        cluster,
        centroid,
        list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, history
    WHERE iteration = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT
    vec_id,
    cluster,
    distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
