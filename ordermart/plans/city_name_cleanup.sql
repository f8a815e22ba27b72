-- Every spelling of a city with its clean name: accents, case, outer spaces and a '/ state' suffix do not count.
WITH places AS (
    SELECT customer_state AS state, customer_city AS city_text FROM shop_customers
    UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
), spellings AS (
    SELECT state, city_text, count(*) AS city_rows,
        trim(regexp_replace(lower(split_part(city_text, '/', 1)), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS tidy
    FROM places GROUP BY ALL
), tidied AS (
    SELECT state, tidy, strip_accents(tidy) AS plain, sum(city_rows) AS tidy_rows FROM spellings GROUP BY ALL
), best AS (
    SELECT state, plain, tidy AS clean_city FROM tidied
    QUALIFY row_number() OVER (PARTITION BY state, plain ORDER BY tidy_rows DESC, tidy) = 1
)
SELECT s.state, s.city_text, s.city_rows, b.clean_city
FROM spellings s
JOIN best b ON b.state IS NOT DISTINCT FROM s.state AND b.plain IS NOT DISTINCT FROM strip_accents(s.tidy)
