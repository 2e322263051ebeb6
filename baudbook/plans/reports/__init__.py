"""Reports: enriched records, start counts, and the chart files derived from them."""
