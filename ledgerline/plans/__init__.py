"""Whole jobs: read landing files, validate, summarise and write folders."""
