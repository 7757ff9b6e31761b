"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Each operator reads only the columns listed in its docstring and returns a new DataFrame, so extra
input columns have no effect, regardless of their names. Empty input produces an empty result.
"""
