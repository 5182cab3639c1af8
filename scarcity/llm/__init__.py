"""Operators that turn a crawl into training data: language, duplicates, mixing, tokens."""
