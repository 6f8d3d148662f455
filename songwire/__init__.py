"""Ingest, enrich and analyse a stream of social posts that share music links, using Spark."""
