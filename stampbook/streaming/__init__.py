"""Structured Streaming versions of the batch jobs.

Most rows in these feeds arrive months late, so the jobs use no watermarks and drop no rows. Each
job stores its checkpoint and output under one folder, and resumes from there on restart.
"""
