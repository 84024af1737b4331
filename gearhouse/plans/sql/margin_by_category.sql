-- margin_by_category: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT year, product_category, sales, cost, sales - cost AS margin,
       CASE WHEN sales <> 0 THEN (sales - cost)::DOUBLE / sales * 100 END AS margin_percent, uncosted_lines
FROM (SELECT year(s.sls_orderdate)::INT AS year, c.cat AS product_category,
             coalesce(sum(s.sls_sales) FILTER (v.prd_cost > 0 AND s.sls_quantity IS NOT NULL AND s.sls_sales IS NOT NULL), 0)::BIGINT AS sales,
             coalesce(sum(v.prd_cost::BIGINT * s.sls_quantity) FILTER (v.prd_cost > 0 AND s.sls_sales IS NOT NULL), 0)::BIGINT AS cost,
             count(*) - count(*) FILTER (v.prd_cost > 0 AND s.sls_quantity IS NOT NULL AND s.sls_sales IS NOT NULL) AS uncosted_lines
      FROM silver_sales s
      LEFT JOIN silver_products v ON v.prd_key2 = trim(s.sls_prdkey) AND v.prd_startdate <= s.sls_orderdate
                                 AND (v.new_enddate IS NULL OR s.sls_orderdate <= v.new_enddate)
      LEFT JOIN silver_categories c ON c.id = v.cat_id
      LEFT JOIN dimension_customers dc ON s.sls_custid = dc.customer_id
      GROUP BY 1, 2)
