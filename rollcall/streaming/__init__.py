"""Structured Streaming jobs.

Each job processes the data available since its checkpoint and then stops, so it can be scheduled at any
frequency. No job sets a watermark: a month's data may arrive years late, and late data is never dropped.
"""
