"""Column expressions: time conversions, tokenizers, text decoding and reports."""
