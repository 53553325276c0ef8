"""Column expressions: tokenizers, text measures, JSON field checks."""
