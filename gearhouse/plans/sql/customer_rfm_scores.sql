-- customer_rfm_scores: the rows the query returns, in DuckDB SQL over the raw extracts.
, valued AS (
    SELECT customer_key, max(order_date) AS last_order, count(DISTINCT order_number) AS orders,
           coalesce(sum(sales_amount), 0)::BIGINT AS spend
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key
)
SELECT *, ntile(5) OVER (ORDER BY last_order, customer_key)::INT AS recency_score,
       ntile(5) OVER (ORDER BY orders, customer_key)::INT AS frequency_score,
       ntile(5) OVER (ORDER BY spend, customer_key)::INT AS value_score
FROM valued
