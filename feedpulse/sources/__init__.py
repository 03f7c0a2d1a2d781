"""Readers and writers: landed responses, bus records, document folders."""
