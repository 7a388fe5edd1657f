"""Readers for raw landed data: price and listing lines, universes, pages."""
