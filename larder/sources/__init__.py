"""Readers and writers: the table store, downloaded CSV files, reports and scratch tables."""
