"""Prepare text corpora for training language models: extract, clean, deduplicate, mix, shard and pack."""
