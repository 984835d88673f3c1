"""Data quality reports on issues masked by cleansing, keep-first deduplication and upserts."""
