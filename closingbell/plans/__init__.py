"""Persisting pipelines: staging loads, star schema, marts, replay and landing."""
