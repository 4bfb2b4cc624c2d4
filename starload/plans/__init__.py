"""Batch jobs: the three nightly loads, the end-to-end refresh, the post-outage backfill and the denormalized export."""
