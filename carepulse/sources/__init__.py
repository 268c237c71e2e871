"""Readers, writers and the FHIR bundle source."""
