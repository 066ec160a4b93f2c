"""Generic DataFrame operators; the jobs in ``martkit.plans`` are compositions of these."""
