"""Readers for the catalogue tables and the landed import inputs."""
