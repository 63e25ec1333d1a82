"""Readers for the XML dump, the standard, code lists, exchange rates and JSON documents."""
