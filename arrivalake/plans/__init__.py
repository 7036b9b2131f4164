"""plans of arrivalake."""
