"""Structured Streaming jobs that keep stored tables up to date.

A job takes a streaming DataFrame and returns its sinks, which :mod:`wordloom.streaming.running`
starts. No job uses a watermark: late data is always processed, so state never expires.
"""
