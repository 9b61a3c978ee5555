"""Data sources and sinks: explicit schemas, stored tables, saved pages and the source site."""
