-- Sample Pearson correlation of each pair of declared figures.
WITH x AS (SELECT declared_count::DOUBLE AS c, declared_balance::DOUBLE AS b, declared_size::DOUBLE AS s FROM declared_deliveries)
SELECT 'declared_count' AS col_a, 'declared_balance' AS col_b, regr_count(b, c)::BIGINT AS n,
       CASE WHEN regr_count(b, c) >= 2 AND regr_sxx(b, c) > 0 AND regr_syy(b, c) > 0 THEN regr_sxy(b, c) / sqrt(regr_sxx(b, c) * regr_syy(b, c)) END AS pearson FROM x
UNION ALL
SELECT 'declared_count', 'declared_size', regr_count(s, c)::BIGINT,
       CASE WHEN regr_count(s, c) >= 2 AND regr_sxx(s, c) > 0 AND regr_syy(s, c) > 0 THEN regr_sxy(s, c) / sqrt(regr_sxx(s, c) * regr_syy(s, c)) END FROM x
UNION ALL
SELECT 'declared_balance', 'declared_size', regr_count(s, b)::BIGINT,
       CASE WHEN regr_count(s, b) >= 2 AND regr_sxx(s, b) > 0 AND regr_syy(s, b) > 0 THEN regr_sxy(s, b) / sqrt(regr_sxx(s, b) * regr_syy(s, b)) END FROM x
