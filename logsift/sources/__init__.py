"""Readers and writers: raw log folders, CSV reports and report bundles."""
