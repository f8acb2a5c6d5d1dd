"""Operators that turn raw web text into training data for language models.

Each module holds one operator on DataFrames and the job that applies it to a
table folder: near-duplicate groups, sequence packing, byte-pair encoding,
language identification, page extraction, fingerprints, secret scans, licence
scans, nearest neighbours and personal data.
"""
