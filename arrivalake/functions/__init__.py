"""functions of arrivalake."""
