SELECT * EXCLUDE (geom), geom.pieces[1].rings[1][1].x AS x, geom.pieces[1].rings[1][1].y AS y,
    CASE
        WHEN coalesce(addrpt_src IN ('intersection', 'Campus_bldg', 'dpw_AddrPts', 'lightrail', 'subway_sta'), true)
            THEN 'source'
        WHEN coalesce(full_addr, '0') = '0' THEN 'full_addr'
        WHEN addr_unit IS NOT NULL THEN 'unit'
        WHEN addr_numbe IS NULL THEN 'no_number'
        WHEN st_name IS NULL THEN 'no_street'
        ELSE 'kept'
    END AS verdict
FROM raw_addresses
