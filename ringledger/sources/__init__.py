"""Readers and writers: declared-schema scans, normalisation, CSV, archives, snapshots."""
