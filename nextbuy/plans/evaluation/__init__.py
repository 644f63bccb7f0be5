"""Jobs that evaluate logged scores and log the results of training runs."""
