"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags."""
