SELECT user_id, margin, 1 / (1 + exp(-margin)) AS score FROM customer_margins
