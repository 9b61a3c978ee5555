"""Structured Streaming jobs that update tables incrementally as input arrives.

Late rows are never dropped. Each job processes the available input and returns; rerunning it with
the same warehouse resumes from its checkpoint.
"""
