"""streaming of arrivalake."""
