WITH squares AS (
    SELECT (floor(x / side) * side)::BIGINT AS xmin, (floor(y / side) * side)::BIGINT AS ymin, side, count() AS points
    FROM kept_addresses, (SELECT 1::BIGINT << level AS side FROM range(4, 21) levels(level))
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM squares
QUALIFY (points <= 500 OR side = 16)
    AND (side = 1048576 OR sum(points) OVER (PARTITION BY side, floor(xmin / side / 2), floor(ymin / side / 2)) > 500)
