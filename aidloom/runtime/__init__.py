"""Runtime utilities for all jobs: session settings, shared storage, scratch space and size checks."""
