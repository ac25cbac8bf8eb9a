"""Column expressions: category, quarter, strict JSON counts and report text formats."""
