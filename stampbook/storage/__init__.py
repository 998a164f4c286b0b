"""Storage layer: staging, the warehouse, keyed tables and temporary folders."""
