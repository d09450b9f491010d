"""Ledger operators: cleaning, detection rules and their windowed building blocks."""
