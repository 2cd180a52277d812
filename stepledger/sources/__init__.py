"""Readers and writers for source tables, export files, season partitions and output tables."""
