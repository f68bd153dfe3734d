"""Statistical models of storms and names, fitted on the full dataset."""
