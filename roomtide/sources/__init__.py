"""Readers for tables, directories of files and remote documents."""
