"""Parse listing text into blocks, fields and records, and audit the parser for data loss."""
