-- The log-price regression for the whole market and for each neighbourhood, solved by cofactors.
WITH moments AS (
    SELECT grouping(neighbourhood) = 1 AS whole_market, neighbourhood, count(*) AS n,
        avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c, avg(y) AS mean_y,
        n * var_pop(a) AS aa, n * covar_pop(a, b) AS ab, n * covar_pop(a, c) AS ac,
        n * var_pop(b) AS bb, n * covar_pop(b, c) AS bc, n * var_pop(c) AS cc,
        n * covar_pop(a, y) AS ya, n * covar_pop(b, y) AS yb, n * covar_pop(c, y) AS yc, n * var_pop(y) AS tss
    FROM (SELECT neighbourhood, accommodates AS a, bedrooms AS b, beds AS c, log_price AS y FROM analysis_rows)
    GROUP BY ROLLUP (neighbourhood)
),
inverted AS (
    SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS determinant,
        if(determinant > 1e-11 * aa * bb * cc, determinant, NULL) AS d,
        (bb * cc - bc * bc) / d AS inv_aa, (ac * bc - ab * cc) / d AS inv_ab, (ab * bc - ac * bb) / d AS inv_ac,
        (aa * cc - ac * ac) / d AS inv_bb, (ab * ac - aa * bc) / d AS inv_bc, (aa * bb - ab * ab) / d AS inv_cc
    FROM moments
),
solved AS (
    SELECT *,
        inv_aa * ya + inv_ab * yb + inv_ac * yc AS coef_accommodates,
        inv_ab * ya + inv_bb * yb + inv_bc * yc AS coef_bedrooms,
        inv_ac * ya + inv_bc * yb + inv_cc * yc AS coef_beds
    FROM inverted
)
SELECT *,
    mean_y - coef_accommodates * mean_a - coef_bedrooms * mean_b - coef_beds * mean_c AS intercept,
    tss - coef_accommodates * ya - coef_bedrooms * yb - coef_beds * yc AS rss
FROM solved
