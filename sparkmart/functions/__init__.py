"""Column builders: the cleaning rules and artifact field rules."""
