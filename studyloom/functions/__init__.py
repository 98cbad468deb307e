"""Column expressions: text normalisation, missing-value predicates, parsing and arithmetic."""
