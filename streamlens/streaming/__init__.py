"""Structured Streaming: replayable sources, sinks, triggers and progress."""
