"""Column expressions: wire-line parsing, UTF-8 repair, scores and report text."""
