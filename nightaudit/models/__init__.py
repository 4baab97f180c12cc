"""Statistical models fitted to the stored data. All training is distributed."""
