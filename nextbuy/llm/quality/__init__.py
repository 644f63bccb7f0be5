"""Document quality filtering: heuristic rules with robust outlier detection, and a trained classifier."""
