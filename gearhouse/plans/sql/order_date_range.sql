-- order_date_range: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT first_orderdate, last_orderdate,
       (year(last_orderdate) - year(first_orderdate)
        - CASE WHEN month(last_orderdate) * 100 + day(last_orderdate)
                  < month(first_orderdate) * 100 + day(first_orderdate) THEN 1 ELSE 0 END)::INTEGER AS date_difference
FROM (SELECT min(order_date) AS first_orderdate, max(order_date) AS last_orderdate FROM fact_sales)
