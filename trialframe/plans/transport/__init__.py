"""Jobs for delivered transport files. All studies run in one query plan, regardless of schema."""
