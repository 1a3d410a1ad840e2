-- Positives and hard negatives of every hundredth embedding, by scoring each anchor against every row.
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT
        anchor.vec_id AS anchor_id,
        other.vec_id,
        anchor.label = other.label AS same_label,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors AS anchor
    JOIN vectors AS other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 100 = 0
),
positives AS (
    SELECT * FROM scores
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    positive.vec_id AS positive_id,
    row_number() OVER (
        PARTITION BY anchor_id, positive.vec_id ORDER BY negative.score DESC, negative.vec_id
    )::INT AS rank,
    negative.vec_id AS negative_id,
    positive.score AS positive_score,
    negative.score AS negative_score
FROM positives AS positive
JOIN scores AS negative USING (anchor_id)
WHERE NOT negative.same_label AND 100 * negative.score BETWEEN 30 * positive.score AND 90 * positive.score
QUALIFY rank <= 10
