"""Storage on the shared file system: tables with atomic writes, and scratch space."""
