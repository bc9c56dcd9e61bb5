"""Operators that turn raw text collections into training data.

Each module holds one operator with its own general interface and the job
that applies it to a folder's ``documents`` table.
"""
