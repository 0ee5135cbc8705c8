"""Structured Streaming jobs that incrementally update tables between batch runs.

Each job processes all available input, stops and returns its table. When called again with the same
`output`, it resumes from its checkpoint and processes only new data.
"""
