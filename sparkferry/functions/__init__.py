"""Column expressions: cleaning rules, log levels and lines, index names, text keys."""
