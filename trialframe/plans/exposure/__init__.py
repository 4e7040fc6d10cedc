"""Treatment exposure: per-subject dose summaries, dosing gaps and daily on-treatment counts."""
