"""Jobs that transform raw order lines into a labelled dataset with train, validation and test splits."""
