"""Table sources and sinks: the catalog, files, databases and scratch storage."""
