WITH positions AS (
    SELECT x, y FROM address_positions UNION SELECT p.x, p.y FROM footprint_steps
), polar AS MATERIALIZED (
    SELECT x, y, a, e, (x - 1312333.333) * 1200 / 3937 AS east, rho0 - y * 1200 / 3937 AS down,
        (sqrt(east * east + down * down) / af) ** (1 / n) AS tangent, atan2(east, down) / n + radians(-77) AS longitude
    FROM state_plane, positions
), solved AS (
    SELECT *, list_reduce(
        range(10)::DOUBLE[],
        lambda phi, step: pi() / 2 - 2 * atan(tangent * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2))
    ) AS latitude
    FROM polar
)
SELECT x, y, degrees(longitude) AS lon, degrees(latitude) AS lat,
    {x: a * longitude, y: a * ln(tan(pi() / 4 + latitude / 2))} AS on_map
FROM solved
