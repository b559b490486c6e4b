"""DataFrame-to-DataFrame building blocks: measures, expectations, rules,
curation, profiles, run logs and lake maintenance."""
