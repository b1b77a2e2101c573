"""Structured Streaming jobs that process event files as they arrive.

Each job is a class that takes a folder for its checkpoints and output. ``start`` begins processing
the input streams, or resumes from an existing checkpoint in that folder, and ``result`` reads the
output written so far.
"""
