"""Column expression helpers: safe casts, UTC date arithmetic and shared business rules."""
