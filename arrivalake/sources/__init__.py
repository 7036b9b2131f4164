"""sources of arrivalake."""
