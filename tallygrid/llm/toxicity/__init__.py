"""Toxicity scoring using a weighted finite-state grammar of abusive clauses."""
