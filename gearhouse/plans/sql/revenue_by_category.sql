-- revenue_by_category: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT product_category, sum(sales_amount)::BIGINT AS total_revenue FROM fact_with_product GROUP BY product_category
