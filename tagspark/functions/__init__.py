"""Column expressions: UTC dates and lookbacks, tag strings, product URLs,
score bands and rule conditions."""
