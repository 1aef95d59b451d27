"""Readers and writers for snapshots, run folders, SQL scripts and relational databases."""
