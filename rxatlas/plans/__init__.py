"""Composed jobs of the atlas and one callable per named query."""
