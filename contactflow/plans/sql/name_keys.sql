-- Name match key: lower-case, no ASCII quotes, ' (jj)' then '(jj)' removed, squeezed.
SELECT source_order, name,
  coalesce(trim(regexp_replace(
    replace(replace(translate(lower(regexp_replace(name, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '"''', ''), ' (jj)', ''), '(jj)', ''),
    '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS name_key
FROM appearances
