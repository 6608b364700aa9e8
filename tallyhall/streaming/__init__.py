"""Structured Streaming jobs that consume the event topic. Each resumes from its checkpoint on restart."""
