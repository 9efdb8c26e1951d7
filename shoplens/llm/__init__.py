"""Preparing text and vectors for language-model training: near copies, language, quality, mixing, sharding."""
