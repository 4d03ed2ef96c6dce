"""Feature encoding, the three model families, grid search and model persistence."""
