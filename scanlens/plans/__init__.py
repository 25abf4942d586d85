"""Jobs that chain operators and save their results."""
