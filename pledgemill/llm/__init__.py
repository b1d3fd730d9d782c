"""Prepare a text corpus for language-model training: extract, filter, deduplicate and pack.

Operators take a DataFrame with `doc_id` and `text` columns (for pages: `page_id`, `url`, `html`).
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
