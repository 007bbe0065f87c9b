"""Operators that prepare text for training language models: extraction, cleaning, de-duplication, mixing, tokenising."""
