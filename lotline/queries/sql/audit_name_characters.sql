SELECT t.st_name, t.st_type, mark, count() AS addresses,
    min(a.addr_numbe) AS min_number, max(a.addr_numbe) AS max_number
FROM address_texts t
JOIN raw_addresses a USING (gid)
JOIN (VALUES ('apostrophe', ''''), ('hyphen', '-'), ('period', '.')) marks(mark, sign) ON contains(t.st_name, sign)
GROUP BY ALL
