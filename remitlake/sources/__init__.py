"""Raw sources: declared schemas, readers, CSV ingestion and freshness monitoring."""
