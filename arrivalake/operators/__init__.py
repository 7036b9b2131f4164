"""operators of arrivalake."""
