"""Clinic jobs and reports: late-payment fines, the community-service roster and their inputs."""
