"""Preparation of training text: scoring, filtering, de-duplication, tokenisation and archiving."""
