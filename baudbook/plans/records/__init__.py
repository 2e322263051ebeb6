"""Record files: loading, appending, validation and deduplication."""
