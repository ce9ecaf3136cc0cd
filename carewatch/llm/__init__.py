"""Operators that prepare text for training language models: scoring, de-duplication, masking, mixing, packing.

Nothing else in the package imports this subpackage.
"""
