"""Declared schemas, table readers, CSV scans and the versioned table store."""
