"""Operators that turn raw pages, documents and messages into training data for language models."""
