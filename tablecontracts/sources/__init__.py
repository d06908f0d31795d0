"""Readers and writers: table folders, raw CSV lines, JDBC and file sinks."""
