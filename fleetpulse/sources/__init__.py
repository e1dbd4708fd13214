"""Readers for the archive, topic logs, timing logs and JDBC tables."""
