"""Data sources: topics, watched directories and stored captures of both."""
