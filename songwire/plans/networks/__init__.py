"""Graph analysis jobs for replies, reposts and links."""
