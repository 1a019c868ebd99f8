"""Readers and writers for season files, stage tables, snapshots and updatable tables."""
