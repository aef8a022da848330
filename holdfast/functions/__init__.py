"""Column expressions for parsing, dates, monetary arithmetic, display formatting and business rules."""
