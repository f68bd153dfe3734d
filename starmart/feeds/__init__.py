"""Additional data sources and their incremental merges into existing tables."""
