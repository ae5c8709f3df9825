"""The campaign jobs, composed from the operators and the preset."""
