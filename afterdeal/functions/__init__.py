"""Column expressions for dates, finance and text, plus statistical helpers."""
