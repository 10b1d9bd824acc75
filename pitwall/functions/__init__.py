"""Scalar column expressions and document schemas."""
