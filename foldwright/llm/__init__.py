"""Text preprocessing for language-model training: archives, filters, deduplication, tokenisation and packing."""
