"""Readers: raw tables, the tag catalog and its source specs, text, JDBC,
warehouse and feature files, and versioned snapshots."""
