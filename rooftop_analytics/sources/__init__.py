"""Readers for the input tables, survey folders and binary irradiance matrices."""
