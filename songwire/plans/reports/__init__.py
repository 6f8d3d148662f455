"""Chart, audience and abuse reports built from the landed posts."""
