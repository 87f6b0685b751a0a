"""Readers for the event tables, raw line feeds and database change logs."""
