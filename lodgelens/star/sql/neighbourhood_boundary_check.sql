-- A ring contains a point if the angles that its edges span, seen from the point, add up to a full turn.
WITH kept AS (SELECT * FROM dim_listings),
pieces AS (
    SELECT *, row_number() OVER () AS piece
    FROM (SELECT neighbourhood, unnest((geojson -> 'coordinates')::DOUBLE[][][][]) AS rings FROM neighbourhood_shapes)
),
edges AS (
    SELECT neighbourhood, piece, ring_number, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT neighbourhood, piece, generate_subscripts(rings, 1) AS ring_number, unnest(rings) AS ring FROM pieces)
),
enclosing_rings AS (
    SELECT x, y, neighbourhood, piece, ring_number
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM kept) p
    JOIN (
        SELECT *, min(a[1]) OVER whole AS west, max(a[1]) OVER whole AS east,
            min(a[2]) OVER whole AS south, max(a[2]) OVER whole AS north
        FROM edges WINDOW whole AS (PARTITION BY piece)
    ) e ON x BETWEEN west AND east AND y BETWEEN south AND north
    GROUP BY ALL
    HAVING abs(sum(atan2(
        (a[1] - x) * (b[2] - y) - (a[2] - y) * (b[1] - x),
        (a[1] - x) * (b[1] - x) + (a[2] - y) * (b[2] - y)))) > pi()
),
found AS (
    SELECT x, y, min(neighbourhood) AS located
    FROM (SELECT x, y, neighbourhood, piece FROM enclosing_rings GROUP BY ALL HAVING max(ring_number) = 1)
    GROUP BY ALL
)
SELECT listing_id, latitude, longitude, neighbourhood AS stated, located,
    CASE WHEN located IS NULL THEN 'outside' WHEN located = neighbourhood THEN 'match' ELSE 'mismatch' END AS verdict
FROM kept
LEFT JOIN found ON x = longitude AND y = latitude
