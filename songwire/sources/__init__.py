"""Data sources: stored tables, landing folders, topics and the music service."""
