"""Connectors that read the workload's inputs."""
