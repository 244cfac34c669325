"""Analytical operators implemented as DataFrame transformations."""
