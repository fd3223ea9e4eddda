"""Column expressions: scores, day keys, text parsing, id checks, array weighting."""
