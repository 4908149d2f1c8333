"""Sources: input tables, workbook bytes, recorded HTTP responses and stored tables."""
