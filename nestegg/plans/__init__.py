"""Pipelines that orchestrate the jobs, from a single model build to the full nightly run."""
