"""Structured Streaming: newly landed daily documents through staging and the fact."""
