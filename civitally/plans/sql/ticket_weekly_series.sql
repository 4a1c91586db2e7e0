-- Weekly tickets and orders from running-total snapshots, gaps filled, running totals.
WITH t AS (SELECT DISTINCT * FROM ticket_sales), flows AS (
  SELECT event_date,
    tickets - coalesce(last_value(tickets IGNORE NULLS) OVER (PARTITION BY box_office ORDER BY event_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS new_tickets,
    orders - coalesce(last_value(orders IGNORE NULLS) OVER (PARTITION BY box_office ORDER BY event_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS new_orders
  FROM t
), agg AS (
  SELECT event_date + CAST((5 - dayofweek(event_date) + 7) % 7 AS INTEGER) AS week_ending,
         coalesce(sum(new_tickets), 0) AS tickets, coalesce(sum(new_orders), 0) AS orders
  FROM flows GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY)) AS DATE) AS week_ending FROM agg
), f AS (
  SELECT s.week_ending, coalesce(tickets, 0) AS tickets, coalesce(orders, 0) AS orders FROM spine s LEFT JOIN agg USING (week_ending)
)
SELECT week_ending, CAST(tickets AS BIGINT) AS tickets, CAST(orders AS BIGINT) AS orders,
       CAST(sum(tickets) OVER (ORDER BY week_ending) AS BIGINT) AS cumulative_tickets,
       CAST(sum(orders) OVER (ORDER BY week_ending) AS BIGINT) AS cumulative_orders
FROM f
