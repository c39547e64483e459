WITH cleaned AS (
    SELECT DISTINCT ON (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
           geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           geolocation_state AS state, trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')) AS city
    FROM geolocation),
states AS (
    SELECT zip_code_prefix, state, row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, state) AS place
    FROM cleaned GROUP BY zip_code_prefix, state),
cities AS (
    SELECT zip_code_prefix, city, row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, city) AS place
    FROM cleaned GROUP BY zip_code_prefix, city),
centres AS (
    SELECT zip_code_prefix, median(lat) AS lat, median(lng) AS lng, count(*) AS observations
    FROM cleaned GROUP BY zip_code_prefix)
SELECT zip_code_prefix, states.state, cities.city, lat, lng, observations
FROM centres JOIN states USING (zip_code_prefix) JOIN cities USING (zip_code_prefix)
WHERE states.place = 1 AND cities.place = 1
