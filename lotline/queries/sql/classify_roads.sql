SELECT gid,
    CASE subtype
        WHEN 'STREX' THEN MAP {'INT': 'motorway', 'FWY': 'trunk', 'PART': 'primary'}[sha_class]
        WHEN 'STRPRD' THEN coalesce(
            MAP {'PART': 'primary', 'MART': 'secondary', 'COLL': 'tertiary', 'LOC': 'unclassified'}[sha_class],
            'residential')
        WHEN 'STRR' THEN MAP {
            'INT': 'motorway', 'FWY': 'trunk', 'PART': 'primary', 'MART': 'secondary', 'LOC': 'tertiary'
        }[sha_class] || '_link'
        WHEN 'STRALY' THEN 'service'
        WHEN 'STRFIC' THEN 'pedestrian'
        WHEN 'STRNDR' THEN 'path'
        WHEN 'STRURB' THEN 'track'
        WHEN 'STRTN' THEN 'motorway'
        ELSE 'road'
    END AS highway,
    CASE subtype WHEN 'STRALY' THEN 'alley' END AS service,
    CASE subtype WHEN 'STRTN' THEN 'yes' END AS tunnel,
    CASE subtype WHEN 'STCLN' THEN 'County Road' END AS note
FROM centerline_texts
