"""Lazy DataFrame plans: feature builds, reports, labels and the purchase model."""
