"""End-to-end batch jobs that read inputs, apply the operators and commit their outputs."""
