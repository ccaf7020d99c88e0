"""Price and volume alert rules, and the batch and streaming operators that apply them."""
