"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long."""
