"""Column expressions for parsing dirty fields and cleaning, tokenizing and scoring text."""
