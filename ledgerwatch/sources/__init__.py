"""Readers and writers for the bank's export folders and the report datasets."""

from ledgerwatch.sources.exports import read_export, scan_folder, load_inputs, Inputs

__all__ = ["read_export", "scan_folder", "load_inputs", "Inputs"]
