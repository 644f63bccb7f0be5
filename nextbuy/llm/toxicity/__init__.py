"""A toxicity classifier trained to avoid flagging text just for mentioning an identity group."""
