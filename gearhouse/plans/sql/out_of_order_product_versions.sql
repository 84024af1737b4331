-- out_of_order_product_versions: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT * FROM (
    SELECT *, lead(prd_startdate) OVER (PARTITION BY prd_key ORDER BY prd_startdate NULLS FIRST) AS test FROM bronze_products)
WHERE prd_startdate > test
