"""Structured Streaming jobs.

Sales can arrive months late and must not be dropped, so no job sets a watermark. Every sink is
idempotent, so a job that stops at any point resumes from its checkpoint without losing or
duplicating rows.
"""
