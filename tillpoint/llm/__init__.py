"""Operators that turn raw text corpora into training data. Nothing else in the library imports this package."""
