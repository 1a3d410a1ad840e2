-- The constants of the Lambert conformal conic projection, in the notation of Snyder (1987).
SELECT 6378137.0::DOUBLE AS a, sqrt((2 - 1 / 298.257222101) / 298.257222101) AS e,
    [cos(phi) / sqrt(1 - (e * sin(phi)) ** 2) FOR phi IN latitudes] AS m,
    [tan(pi() / 4 - phi / 2) / ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2) FOR phi IN latitudes] AS t,
    ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n,
    a * m[1] / (n * t[1] ** n) AS af,
    af * t[3] ** n AS rho0
FROM (SELECT [radians(38.3), radians(39.45), radians(37 + 40 / 60)] AS latitudes)
