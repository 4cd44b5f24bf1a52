"""Streaming jobs: revealed actuals merged into the history, and scored against a standing forecast."""

__all__ = []
