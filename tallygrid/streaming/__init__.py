"""Structured Streaming jobs that keep an output table up to date.

The jobs run the batch operators as streaming aggregations. They use no watermarks, so late data is
always included. A job restarted with the same path resumes from its checkpoint.
"""
