-- customer_retention: the rows the query returns, in DuckDB SQL over the raw extracts.
, dated AS (SELECT customer_key AS c, date_trunc('month', order_date)::DATE AS m, sales_amount FROM fact_sales
            WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
won AS (SELECT c, min(m) AS cohort FROM dated GROUP BY c),
sizes AS (SELECT cohort, count(*) AS n FROM won GROUP BY cohort)
SELECT cohort AS cohort_month, date_diff('month', cohort, m)::INT AS months_later, count(DISTINCT c) AS customers,
       any_value(n) AS cohort_size, count(DISTINCT c) / any_value(n) AS retention, sum(sales_amount)::BIGINT AS sales
FROM dated JOIN won USING (c) JOIN sizes USING (cohort) GROUP BY cohort, m
