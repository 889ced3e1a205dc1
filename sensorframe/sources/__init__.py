"""Readers for the input tables and decoders for their JSON, XML and CSV payloads."""
