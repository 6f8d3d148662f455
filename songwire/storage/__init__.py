"""Storage layer: idempotent outputs that a retried or restarted job can safely rewrite."""
