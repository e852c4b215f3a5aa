"""Readers for topics, landed files, database tables and seeded generators."""
