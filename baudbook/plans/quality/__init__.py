"""Data quality checks for records that are excluded from the reports or conflict with them."""
