"""Detect benchmark text in training documents using suffix arrays, and drop the contaminated documents."""
