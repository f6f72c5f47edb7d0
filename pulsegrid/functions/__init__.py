"""Column expressions: payload decoding, reading checks, windows, JSON."""
