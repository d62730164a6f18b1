"""End-to-end directory jobs composed from the operators."""
