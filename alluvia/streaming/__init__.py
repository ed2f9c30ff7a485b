"""Streaming jobs that consume the change streams and resume from a checkpoint on restart.

Each ``start`` takes a trigger interval: a value such as ``"10 seconds"`` to run continuously, or
None to process the available data and then stop.
"""
