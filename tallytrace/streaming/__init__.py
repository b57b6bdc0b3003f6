"""Structured Streaming jobs that update results incrementally as data arrives.

Logs arrive weeks late and their lines out of order, so these streams do not use watermarks.
Final results are independent of arrival order, micro-batch size and restarts.
"""
