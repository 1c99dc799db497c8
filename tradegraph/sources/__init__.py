"""Readers of raw exports and metric results, and writers of reports."""
