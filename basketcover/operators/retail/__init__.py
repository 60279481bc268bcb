"""Popularity, basket and customer analyses over invoice rows."""
