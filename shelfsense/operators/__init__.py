"""DataFrame operators: harmonization, master enrichment, dedupe/validation, shares, analyses."""
