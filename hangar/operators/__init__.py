"""DataFrame-to-DataFrame operators: staging models, marts, checks and derivations."""
