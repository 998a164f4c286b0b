"""Config-driven daily pipelines that ingest the feeds, load the targets, or both."""
