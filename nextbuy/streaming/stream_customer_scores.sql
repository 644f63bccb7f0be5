SELECT user_id, 1 / (1 + exp(-margin)) AS score FROM customer_margins
