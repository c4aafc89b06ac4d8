"""Statistical models trained on the collected data."""
