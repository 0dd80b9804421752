"""Corpus preparation for language-model training: filtering, de-duplication, extraction and mixing as Spark jobs."""
