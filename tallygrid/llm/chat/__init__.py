"""Render conversations as training text with a compiled, sandboxed template."""
