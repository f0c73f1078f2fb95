"""Column expressions shared by the operators: pressure parsing, grading, list tests, ratios."""
