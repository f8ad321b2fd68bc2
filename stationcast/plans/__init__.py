"""Ready-to-run jobs and the reference SQL that states the deterministic ones."""
