"""Per-value helpers: header names, cell text, HTML, URLs and JVM column expressions."""
