"""Operators that prepare text for training language models: extraction,
filtering, de-duplication, tokenization, packing and search."""
