SELECT *, row_number() OVER (PARTITION BY suburb ORDER BY round(1000 * distance_km), neighbour)::INT AS nearness
FROM (
    SELECT a.suburb, b.suburb AS neighbour, 2 * 6371 * asin(sqrt(least(1,
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS distance_km
    FROM located_suburbs a JOIN located_suburbs b ON a.suburb <> b.suburb
)
WHERE distance_km <= 3
