"""Readers and writers: raw feeds, screening layers, staging and alerts tables, JDBC."""
