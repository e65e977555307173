"""Plans: the quality, enrichment, report, decoding and contract dataflows."""
