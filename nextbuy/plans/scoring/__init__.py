"""Jobs that apply, evaluate and explain a saved model."""
