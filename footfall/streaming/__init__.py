"""Streaming jobs that update the lake as data arrives.

Sessions can arrive weeks late and some have incorrect timestamps, so these jobs use no watermarks and never drop
late rows. Each job produces the same result regardless of micro-batch boundaries or restarts.
"""
