"""Remaining useful life (RUL) and wear models, and a versioned model store."""
