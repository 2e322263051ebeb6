"""Models that impute missing states, years and durations, and cluster regions."""
