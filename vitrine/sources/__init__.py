"""Readers and writers: raw exports, staging CSV, workbooks, processed tables and the warehouse."""
