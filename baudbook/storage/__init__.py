"""Directories and tables on the cluster's file system. Existing output is never deleted."""
