SELECT DISTINCT ON (suburb) suburb, radians(longitude) AS lon, radians(latitude) AS lat
FROM dim_suburbs WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 ORDER BY suburb, longitude, latitude
