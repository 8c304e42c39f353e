"""The stored star schema and the jobs that load and publish it."""
