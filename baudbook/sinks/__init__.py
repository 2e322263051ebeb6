"""Writers for record files, reports, tables and individually named files."""
