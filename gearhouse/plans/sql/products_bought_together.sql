-- products_bought_together: the rows the query returns, in DuckDB SQL over the raw extracts.
, held AS (
    SELECT DISTINCT sls_ordnum AS o, trim(sls_prdkey) AS p FROM silver_sales
    WHERE sls_ordnum IS NOT NULL AND trim(sls_prdkey) IN (SELECT trim(prd_key2) FROM silver_products WHERE prd_key2 IS NOT NULL)
),
sold AS (SELECT p, count(*) AS n FROM held GROUP BY p),
ranked AS (
    SELECT a.p, b.p AS q, count(*) AS shared, row_number() OVER (PARTITION BY a.p ORDER BY count(*) DESC, b.p) AS rank
    FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY a.p, b.p
)
SELECT r.p AS product_number, rank::INT AS rank, q AS partner_number, shared AS shared_orders, s.n AS product_orders,
       shared::DOUBLE * (SELECT count(DISTINCT o) FROM held) / s.n / t.n AS lift
FROM ranked r JOIN sold s ON s.p = r.p JOIN sold t ON t.p = r.q WHERE rank <= 5
