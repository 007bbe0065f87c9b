"""Reusable DataFrame building blocks: joins over the bank schema, ranks, de-duplication."""
