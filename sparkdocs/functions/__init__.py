"""Column expressions: text analysis, scoring, JSON, request options and predicates."""
