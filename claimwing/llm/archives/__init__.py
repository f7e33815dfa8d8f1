"""Web archives: `arc` reads legacy ARC files, `warc` reads and writes WARC, and `convert` converts ARC to WARC."""
