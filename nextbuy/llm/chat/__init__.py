"""Convert reply trees to formatted conversations with a loss mask, using built-in Spark functions."""
