-- orphan_sales_lines: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT sls_ordnum AS order_number, sls_prdkey, sls_custid,
       CASE WHEN NOT has_product AND NOT has_customer THEN 'both' WHEN NOT has_product THEN 'product' ELSE 'customer' END AS missing
FROM (SELECT s.*,
             EXISTS (SELECT 1 FROM dimension_products p WHERE trim(p.product_number) = trim(s.sls_prdkey)) AS has_product,
             EXISTS (SELECT 1 FROM dimension_customers c WHERE c.customer_id = s.sls_custid) AS has_customer
      FROM silver_sales s)
WHERE NOT has_product OR NOT has_customer
