"""Batch jobs that read and write directories. An interrupted job leaves no partial output and can be restarted."""
