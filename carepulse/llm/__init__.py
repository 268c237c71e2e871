"""Training-data preparation over a table of documents: privacy and secret scans, exact, near and
substring deduplication, language identification, quality scoring, source mixing and tokenizing.

Every operator takes a DataFrame with at least ``doc_id`` (long) and ``text`` (string).
"""
