"""Multi-step jobs: the nightly load, type-2 patient history and the partitioned archive."""
