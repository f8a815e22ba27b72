-- One location per postal prefix from distinct rows.
WITH d AS (
    SELECT geolocation_zip_code_prefix AS z, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
        count(*) AS copies
    FROM geolocation GROUP BY ALL
), st AS (
    SELECT z, geolocation_state AS state,
        row_number() OVER (PARTITION BY z ORDER BY count(*) DESC, geolocation_state) AS rn
    FROM d GROUP BY z, geolocation_state
)
SELECT d.z AS zip_code_prefix, sum(copies) AS raw_rows, count(*) AS distinct_rows,
    avg(CASE WHEN regexp_full_match(geolocation_lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END) AS lat,
    avg(CASE WHEN regexp_full_match(geolocation_lng, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END) AS lng,
    any_value(st.state) AS state, count(DISTINCT geolocation_city) AS city_spellings
FROM d LEFT JOIN st ON st.z = d.z AND st.rn = 1
GROUP BY d.z
