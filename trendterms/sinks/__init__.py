"""Sinks: the message queue, and durable tables that later runs merge into."""
