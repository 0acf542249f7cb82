"""Column expressions: safe arithmetic, money, market time and strict text parsing."""
