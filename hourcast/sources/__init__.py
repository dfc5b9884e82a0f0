"""Readers and writers: trip files, stored tables and the staging listing."""
