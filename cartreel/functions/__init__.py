"""Column expressions for parsing dirty text, tokenization, vectors and exact count comparisons."""
