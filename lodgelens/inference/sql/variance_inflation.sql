WITH products AS (
    SELECT sum(a * a) AS aa, sum(a * b) AS ab, sum(a * c) AS ac, sum(b * b) AS bb, sum(b * c) AS bc, sum(c * c) AS cc
    FROM (SELECT accommodates::DOUBLE AS a, bedrooms AS b, beds AS c FROM analysis_rows)
)
SELECT feature, vif, coalesce(vif < 5, false) AS acceptable
FROM (
    SELECT unnest(['accommodates', 'bedrooms', 'beds']) AS feature,
        unnest([aa * (bb * cc - bc * bc), bb * (aa * cc - ac * ac), cc * (aa * bb - ab * ab)])
            / nullif(aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac), 0) AS vif
    FROM products
)
