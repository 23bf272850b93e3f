"""Table sources and sinks: raw event tables, the catalog, feature and aggregate tables."""
