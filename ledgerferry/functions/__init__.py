"""Column expressions for text, dates, money, types, defaults, cells and log lines."""
