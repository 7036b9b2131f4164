"""Corpus preparation for language-model training: near-duplicate search, archives, token files,
shards, quality and language models, packing, benchmark decontamination and secret scans."""
