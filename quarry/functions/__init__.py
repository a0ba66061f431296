"""Column expressions: tokenizers, wiki title and link extraction, rating-line parsing."""
