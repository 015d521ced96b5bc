"""End-to-end batch jobs that read from input locations and publish to an output location."""
