"""Batch jobs that write tables or lake partitions, and the pipelines built from them."""
