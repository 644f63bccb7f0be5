"""Near-duplicate detection using SimHash fingerprints, bit-sliced comparison and connected components."""
