-- Each piece of each footprint, repaired on its own, with the addresses and mapped buildings that it meets.

CREATE TABLE pieces AS
SELECT gid, piece_no, piece AS geom
FROM buildings, LATERAL split_pieces(geom);

CREATE TABLE repaired AS
SELECT gid, piece_no, sha2(to_json(geom), 256) AS shape, repair_geometry(geom) AS geom
FROM pieces;

-- Copies of a shape and piles of addresses are matched once each, not once per pair.
CREATE TABLE shapes AS
SELECT shape, any_value(geom) AS geom FROM repaired GROUP BY shape;

CREATE TEMPORARY VIEW positions AS
SELECT geom, count(*) AS addresses FROM raw_addresses GROUP BY geom;

CREATE TABLE addresses_met AS
SELECT /*+ MERGE(a) */ shape, sum(addresses) AS addresses
FROM (SELECT shape, place FROM shapes, LATERAL left_places(geom, 128)) AS a
JOIN (SELECT addresses, place FROM positions, LATERAL right_places(geom, 128)) AS b ON places_meet(a.place, b.place)
GROUP BY shape;

CREATE TABLE projected AS
SELECT shape, reproject(geom, 3857) AS geom FROM shapes;

CREATE TEMPORARY VIEW mapped_buildings AS
SELECT DISTINCT osm_id, geom FROM mapped_polygons WHERE building != '';

CREATE TABLE mapped_met AS
SELECT /*+ MERGE(a) */ shape, count(DISTINCT osm_id) AS mapped
FROM (SELECT shape, place FROM projected, LATERAL left_places(geom, 64)) AS a
JOIN (SELECT osm_id, place FROM mapped_buildings, LATERAL right_places(geom, 64)) AS b ON places_meet(a.place, b.place)
GROUP BY shape;

CREATE TABLE piece_matches AS
SELECT
    gid,
    piece_no,
    size(geom.pieces) AS polygons,
    planar_area(geom) AS area,
    zeroifnull(addresses) AS addresses,
    zeroifnull(mapped) AS mapped
FROM repaired
LEFT JOIN addresses_met USING (shape)
LEFT JOIN mapped_met USING (shape);
