"""Per-series models, fitted in a single job and stored as tables."""
