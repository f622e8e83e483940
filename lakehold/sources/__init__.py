"""Readers and writers: landed CSV, stored tables, external file formats, documents."""
