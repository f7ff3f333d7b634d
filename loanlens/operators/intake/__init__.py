"""Parsing and validation of a loan extract before loading."""
