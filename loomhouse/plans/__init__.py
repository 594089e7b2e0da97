"""Marketplace plans: conforming the sources, loading the star, reporting."""
