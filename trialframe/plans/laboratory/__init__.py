"""Laboratory results: the analysis table, shift tables, treatment effects and liver safety."""
