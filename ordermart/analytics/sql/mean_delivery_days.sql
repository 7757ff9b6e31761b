SELECT avg(date_diff('day', purchase_date_id, delivered_customer_date_id)) AS media_dias FROM facts
