"""Readers and writers: raw click and edge-list lines, stored tables, reports."""
