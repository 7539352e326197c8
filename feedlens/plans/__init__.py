"""Analyses as DataFrame plans: rating analytics and review-text analytics."""
