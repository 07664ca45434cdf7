"""Structured Streaming versions of the log jobs.

Sources are folders of landing files read in arrival order. State lives in
each query's checkpoint, so a stopped query resumes where it left off.
"""
