"""Column expressions: code cleaning, state recoding, link extraction, geometry."""
