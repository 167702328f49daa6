"""The three models built from the operators, and their end-to-end jobs."""
