"""Text-corpus operators: language, duplicates, contamination, tokens, personal data, archives, vector search."""
