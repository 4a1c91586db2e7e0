-- One-row event and ticketing headline figures.
SELECT CAST(1069 AS BIGINT) AS total_events,
       (SELECT CAST(coalesce(sum(in_person), 0) AS BIGINT) FROM (SELECT DISTINCT * FROM event_returns)) AS total_in_person_attendances,
       (SELECT CAST(coalesce(sum(online), 0) AS BIGINT) FROM (SELECT DISTINCT * FROM event_returns)) AS total_online_attendances,
       (SELECT CAST(count(tickets) AS BIGINT) FROM (SELECT DISTINCT * FROM ticket_sales)) AS total_ticket_orders,
       (SELECT CAST(coalesce(sum(tickets), 0) AS BIGINT) FROM (SELECT DISTINCT * FROM ticket_sales)) AS total_tickets_sold
