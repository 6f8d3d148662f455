"""Maintenance jobs that rebuild, compact, repair and extend the stored tables."""
