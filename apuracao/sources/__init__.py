"""Readers of the vote and registry tables, delivered vote files and CSV sinks."""
