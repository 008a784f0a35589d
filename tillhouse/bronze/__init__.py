"""Bronze layer: ingestion and inspection of raw landing files."""
