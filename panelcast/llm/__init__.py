"""Operators that turn raw text, pages and embeddings into training data for language models.

The forecasting code never imports this subpackage. ``panelcast.llm.jobs`` applies each operator to a folder of tables.
"""
