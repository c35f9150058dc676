"""sources of opslake."""
