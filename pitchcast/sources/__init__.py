"""Data sources and sinks: schema definitions, stored pages, landing tables and the warehouse."""
