"""Query plan patterns that keep work distributed under data skew.

These utilities are domain-agnostic and do not depend on the point, transaction or text schemas.
"""
