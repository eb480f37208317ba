"""Structured Streaming front ends of the silver and fact loads."""

__all__ = []
