"""Detects and redacts email addresses, IP addresses, card numbers and phone numbers.

Well-formed values are always treated as PII. For the rest, high-recall patterns generate overlapping
``candidates``, gradient-boosted trees score each on format and context, and calibrated thresholds
determine which to redact.
"""
