"""Loyalty programme reports built from the star schema and the staged feeds."""
