"""Multi-step jobs that read sources and write lake tables. All jobs are safe to rerun."""
