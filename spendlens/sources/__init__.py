"""Readers and writers: staged tables, raw CSV and XLSX downloads, report exports."""
