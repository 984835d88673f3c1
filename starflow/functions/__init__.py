"""Column expressions for cleansing feed values. None raises on bad input, even in ANSI mode."""
