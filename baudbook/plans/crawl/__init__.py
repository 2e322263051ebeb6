"""Crawl jobs for index pages and downloads: fetch planning, fetch history and change detection."""
