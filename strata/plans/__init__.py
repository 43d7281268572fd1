"""The sales warehouse model built from the generic operators."""
