"""Readers and writers: yearly tables, change feed, database extracts, the partitioned lake and mart storage."""
