"""Column expressions for dates, monetary amounts and CSV cells."""
