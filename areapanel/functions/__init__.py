"""Column expressions: white-space stripping, normalised keys, text numbers and marker styling."""
