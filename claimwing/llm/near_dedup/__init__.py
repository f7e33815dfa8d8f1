"""Near-duplicate detection with MinHash. `dedup` is the entry point, and the other modules implement its stages."""
