-- layer_reconciliation: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT entity, bronze_rows, silver_rows, gold_rows, bronze_rows - silver_rows AS dropped, gold_rows - silver_rows AS multiplied FROM (
SELECT 'customers' AS entity, (SELECT count(*) FROM crm_cust_info) AS bronze_rows, (SELECT count(*) FROM silver_customers) AS silver_rows, (SELECT count(*) FROM dimension_customers) AS gold_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products), (SELECT count(*) FROM dimension_products)
UNION ALL SELECT 'sales', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM fact_sales))
