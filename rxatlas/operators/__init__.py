"""Composable ``DataFrame -> DataFrame`` operators of the atlas."""
