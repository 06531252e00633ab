"""Operators that prepare text for training language models: quality rules, near and
exact duplicates, secrets, tokens, packing, chat formatting, URL filters and archives."""
