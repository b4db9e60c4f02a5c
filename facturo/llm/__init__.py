"""Text corpus operators: tokens, packing, duplicates, toxicity, personal data and secrets."""
