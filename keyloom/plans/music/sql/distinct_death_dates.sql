SELECT DISTINCT died
FROM performers
WHERE NOT regexp_full_match(
    died,
    '[\t-\r\x1C- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}\p{Zl}\p{Zp}]*'
)
ORDER BY died
