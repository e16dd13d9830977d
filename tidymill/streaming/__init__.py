"""Structured Streaming versions of the jobs.

Each job stores its output and checkpoint in one folder and resumes from there with exactly-once
semantics. Exports can arrive weeks late and must still be counted, so no job sets a watermark;
aggregates that are never finalized are stored in tables rather than in the state store.
"""
