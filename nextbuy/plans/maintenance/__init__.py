"""Jobs that apply late-arriving changes to stored tables."""
