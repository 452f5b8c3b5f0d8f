WITH suburbs AS (SELECT DISTINCT suburb, {{title: suburb}} AS name FROM dim_suburbs),
areas AS (SELECT *, list_transform(string_split(sa2_area, ' - '), lambda piece: trim(piece, ' ')) AS pieces FROM dim_sa_geography)
SELECT suburb, sa4_area, sa2_area, CASE WHEN sa2_area IS NULL THEN 'none' WHEN name = sa2_area THEN 'whole' ELSE 'piece' END AS link
FROM suburbs LEFT JOIN areas ON name = sa2_area OR list_contains(pieces, name)
