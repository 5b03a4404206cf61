SELECT *, first_value(state) OVER place AS usual_state, first_value(city) OVER place AS usual_city
FROM (SELECT state, city, count(*) AS n_planes FROM rooftop_planes GROUP BY ALL)
WINDOW place AS (PARTITION BY lower(nfc_normalize(trim(state))), lower(nfc_normalize(trim(city)))
                 ORDER BY n_planes DESC, state, city)
