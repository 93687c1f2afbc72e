"""Continuous loading of the meal and contract feeds, and risk refresh."""

__all__ = []
