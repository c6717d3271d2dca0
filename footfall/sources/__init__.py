"""Readers and writers. Every location is a URI on a Hadoop-compatible file system, including ``s3a://``."""
