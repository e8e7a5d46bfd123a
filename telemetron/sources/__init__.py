"""Readers: catalog and file tables, the message topic, CSV text, access logs, JDBC."""
