"""Reusable table operators; the race models are thin uses of them."""
