"""Fraud detection rules, supporting evidence and analyses for investigating rule hits."""
