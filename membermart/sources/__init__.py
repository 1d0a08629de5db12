"""Scans, sources and sinks: feed readers, partitioned table writes and staging."""
