"""Table schemas, typed reads and layout-aware writes."""
