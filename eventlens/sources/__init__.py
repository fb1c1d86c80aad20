"""Loaders: stored tables, raw text, delimited logs, JSON documents, JDBC."""
