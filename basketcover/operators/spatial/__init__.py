"""Spatial operators on a point set: radius queries, nearest neighbours, components and nets."""
