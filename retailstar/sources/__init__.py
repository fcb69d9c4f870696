"""Readers and writers: raw tables, uploaded feed text, CSV files, JDBC and warehouse sinks."""
