"""Models trained on loaded sales and evaluated on held-out sales."""
