-- Twenty equal-width bins of customer balances, empty bins included.
WITH v AS (SELECT balance AS x FROM crm_customers WHERE balance IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v.x - b.lo) * 20 / (b.hi - b.lo))::INT + 1, 20) END AS bin
  FROM v, b
), c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT g.bin::INT AS bin, b.lo::DOUBLE + (g.bin - 1) * ((b.hi - b.lo)::DOUBLE / 20) AS bin_lo,
       b.lo::DOUBLE + g.bin * ((b.hi - b.lo)::DOUBLE / 20) AS bin_hi, coalesce(c.n, 0)::BIGINT AS count
FROM range(1, 21) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
