"""Retrieval-augmented scoring of open deals: describe them, retrieve similar closed deals and prompt an LLM."""
