"""Structured Streaming jobs and the watermark rules they follow."""
